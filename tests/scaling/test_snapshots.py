from linktide.sources.snapshots import SnapshotFolder, saved_state
from tests.helpers import collect_sorted_rows


def test_compressed_snapshot_is_smaller_and_round_trips(spark, tmp_path):
    state_df = spark.range(2_000).selectExpr(
        "md5(string(id)) AS node_id",
        "1 / (id + 3) AS rank",
        "array(md5(string(id % 7)), md5(string(id + 1))) AS links",
    )
    snapshots = SnapshotFolder(spark, str(tmp_path))
    snapshots.write(0, state_df)
    SnapshotFolder(spark, str(tmp_path), compression="gzip").write(1, state_df)
    assert snapshots.finished_steps() == [0, 1]
    assert collect_sorted_rows(
        saved_state(snapshots.lines([1], numbered=True)).drop("step")
    ) == collect_sorted_rows(state_df)
    sizes = [
        sum(
            part_file.stat().st_size
            for part_file in tmp_path.glob(f"step={step}/part-*")
        )
        for step in (0, 1)
    ]
    assert sizes[1] < sizes[0] / 2
