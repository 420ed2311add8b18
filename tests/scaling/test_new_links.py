from linktide.learning.new_links import POPULARITY_BASELINE, LinkSuggester, count_hits
from linktide.plans.literals import literal_table
from tests.helpers import make_links_df, collect_sorted_rows


def test_count_hits_shuffles_few_unmatched_rows(spark, shuffled_rows):
    suggested_df, added_df = (
        spark.range(start, start + 20_000).selectExpr(
            "string(id DIV 10) AS src", "string(id) AS dst"
        )
        for start in (0, 19_900)
    )
    hit_count, shuffled_count = shuffled_rows(
        lambda: count_hits(suggested_df, added_df.filter("dst % 10 = 0"))
    )
    assert hit_count == 10
    assert shuffled_count < 3_000


def test_high_degree_source_considers_only_top_unlinked_targets(spark):
    pages = [f"page{i:04d}" for i in range(2_500)]
    linked_pages = pages[:995] + pages[1_000:1_200] + pages[2_000:]
    edges = [
        *(("wide", page) for page in linked_pages),
        *(("rest", page) for page in set(pages) - set(linked_pages)),
    ]
    suggester = LinkSuggester(
        make_links_df(spark, edges),
        literal_table(spark, [], "node_id string, site_id bigint"),
    )
    suggested_targets = [
        dst
        for _, _, dst, _ in collect_sorted_rows(suggester.suggest(POPULARITY_BASELINE))
    ]
    assert suggested_targets == pages[:10] + pages[995:1_000] + pages[1_200:1_205]
    assert suggester._contenders.count() <= 30
