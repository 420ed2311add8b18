"""Tests for extracting adjacency lists from HTML. The inline pages and URLs are synthetic test data."""

from html.parser import HTMLParser
from urllib.parse import urldefrag, urljoin

import pytest
from pyspark.sql import functions as F

from linktide.functions.markup import href_of, extract_link_tags
from linktide.functions.urls import (
    url_rejection_reason,
    normalize_url,
    address_parts,
    resolve_url,
)
from linktide.jobs.text_graph import extract_link_graph
from linktide.plans.literals import literal_table
from linktide.sources.adjacency import read_adjacency
from tests.helpers import (
    collect_by_key,
    run_sql,
    collect_sorted_rows,
    write_crawl_dataset,
)

# Examples from RFC 3986, section 5.4, for the base URL http://a/b/c/d;p?q.
URL_RESOLUTION_CASES = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q#s",
    "g;x?y#s": "http://a/b/c/g;x?y#s",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "./": "http://a/b/c/",
    "..": "http://a/b/",
    "../g": "http://a/b/g",
    "../..": "http://a/",
    "../../../../g": "http://a/g",
    "/./g": "http://a/g",
    "/../g": "http://a/g",
    "g.": "http://a/b/c/g.",
    "..g": "http://a/b/c/..g",
    "./../g": "http://a/b/g",
    "./g/.": "http://a/b/c/g/",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/../x": "http://a/b/c/g#s/../x",
    "http:g": "http:g",
}


def evaluate_expression(spark, expression, texts) -> dict:
    df = literal_table(spark, [(text,) for text in texts], "text string")
    return collect_by_key(df.select("text", expression(F.col("text")).alias("found")))


def hrefs(page):
    return F.transform(extract_link_tags(page), href_of)


def test_url_resolution_follows_rfc_3986(spark):
    def resolve_against_base(reference):
        parts = resolve_url(
            address_parts(reference), address_parts(F.lit("http://a/b/c/d;p?q"))
        )
        return F.concat(
            *(
                parts[name]
                for name in ("scheme", "authority", "path", "query", "fragment")
            )
        )

    expected = URL_RESOLUTION_CASES | {
        "?": "http://a/b/c/d;p?",
        "x//y/../z": "http://a/b/c/x//z",
        "//h/../y": "http://h/y",
    }
    assert evaluate_expression(spark, resolve_against_base, expected) == expected


def test_url_normalization_changes_only_scheme_host_empty_path_and_fragment(spark):
    def normalize_or_reject(url):
        return F.coalesce(
            url_rejection_reason(address_parts(url)), normalize_url(address_parts(url))
        )

    expected = {
        "HTTP://Ann@Example.COM:80/A/../%7e?Q=1#top": "http://Ann@example.com:80/A/../%7e?Q=1",
        "https://h?": "https://h/?",
        "http://[::A]:8": "http://[::a]:8/",
        "http://h/a\N{NO-BREAK SPACE}b": "http://h/a\N{NO-BREAK SPACE}b",
        **dict.fromkeys(
            ["", "/path", "ftp://h/", "httpx://h/", " http://h/"], "not_http"
        ),
        **dict.fromkeys(
            ["http:g", "http:///g", "http://:80/", "http://ann@/"], "no_host"
        ),
        **dict.fromkeys(
            ["http://h/a b", "http://h/\n", "http://h/#a\tb"], "white_space"
        ),
    }
    assert evaluate_expression(spark, normalize_or_reject, expected) == expected


def test_link_extraction_matches_browser_parsing(spark):
    expected = {
        """<A HREF="a"><a\nhref = 'b'><a id=1 href=c/><a/href=" d\t"/>""": [
            "a",
            "b",
            "c/",
            "d",
        ],
        """<a title="> href=no" data-href=no href="it's" href=second>""": ["it's"],
        """<a href><a href=""><a name=x><abbr href=no><link href=no></a href=no><a hreflang=no>""": [
            "",
            "",
        ],
        """<!-- <a href=no> --><a href=a><!--><a href=b><!-- <a href=no>""": ["a", "b"],
        """<SCRIPT>"<a href=no></scripts><!--"</Script ><a href=a><style><a href=no>""": [
            "a"
        ],
        """<img alt="<a href=no><!--"><scripted>1 < 2 <a href=a>""": ["a"],
        """<a href=a><a href="open><p>""": ["a"],
        "": [],
    }
    assert evaluate_expression(spark, hrefs, expected) == expected


def test_character_references_are_decoded_once(spark):
    cases = {
        "?a=1&amp;b=2&amp;amp;": "?a=1&b=2&amp;",
        "?a=1&copy=2&notes&unknown;&&#;": "?a=1&copy=2&notes&unknown;&&#;",
        "&eacute;&eacute/&#233;&#xE9&#x1F600;": "éé/éé\U0001f600",
        "&#128;&#0;&#xD800;&#99999999999999999999;&#xFEFF;": "€"
        + "\N{REPLACEMENT CHARACTER}" * 3
        + "\N{BOM}",
        "&#32;a%20b&NewLine;": "a%20b",
    }
    expected = {
        f'<a href="{encoded}">': [decoded] for encoded, decoded in cases.items()
    }
    assert evaluate_expression(spark, hrefs, expected) == expected


@pytest.mark.parametrize("piece", ["<a href=x ", "<!-- ", "<script>", "<p a='b' "])
def test_long_malformed_html_does_not_overflow_or_hang(spark, piece):
    assert list(
        evaluate_expression(spark, hrefs, ["<a href=a>" + piece * 100_000]).values()
    ) == [["a"]]


def test_extract_link_graph_writes_valid_graph_and_quarantines_rejected_rows(
    spark, tmp_path
):
    pages = [
        (1, "http://a.test/x#old", "<a href=gone>"),
        (
            2,
            "HTTP://A.test/x",
            "<a href=z><a href='mailto:m'><a href=#top><a href=z><a href='//B.test'>",
        ),
        (3, "http://a.test/x", None),
        (
            4,
            "http://b.test",
            "<a href=p><base target=t><base href='../d/'><base href=/no/><a href='q r'>",
        ),
        (5, "https://c.test/", ""),
        (6, None, "<a href=http://lost.test>"),
        (7, "file:///x", "<a href=http://lost.test>"),
    ]
    data_dir = write_crawl_dataset(tmp_path / "data", pages=pages)
    output_dir = tmp_path / "out"
    assert collect_by_key(extract_link_graph(spark, data_dir, str(output_dir))) == {
        "http://a.test/x": "http://a.test/z http://a.test/x http://a.test/z http://b.test/",
        "http://b.test/": "http://b.test/d/p",
        **dict.fromkeys(
            ["http://a.test/z", "http://b.test/d/p", "https://c.test/"], ""
        ),
    }
    read_adjacency(spark, str(output_dir / "adjacency"), strict=True)
    reasons = collect_by_key(
        spark.read.parquet(str(output_dir / "quarantine/pages")).drop("url")
    )
    assert reasons == {1: "superseded", 3: "no_html", 6: "no_url", 7: "not_http"}
    quarantined_links_df = spark.read.parquet(
        str(output_dir / "quarantine/links")
    ).drop("node_id")
    assert collect_sorted_rows(quarantined_links_df) == [
        (2, 2, "mailto:m", "not_http"),
        (4, 2, "q r", "white_space"),
    ]


def test_large_page_preserves_all_links_in_order(spark, tmp_path):
    page = "<base href=/d/>" + "".join(f"<a href={i}>" for i in range(20_000))
    adjacency = collect_by_key(
        extract_link_graph(
            spark, write_crawl_dataset(tmp_path, pages=[(1, "http://a.test/", page)])
        )
    )
    assert adjacency["http://a.test/"].split() == [
        f"http://a.test/d/{i}" for i in range(20_000)
    ]


def test_sample_page_links_match_stdlib_html_parser(spark, data_root):
    data_dir, expected = data_root / "sf0.1", {}
    for _, url, page in collect_sorted_rows(
        run_sql("FROM pages WHERE url IS NOT NULL AND html IS NOT NULL", data_dir)
    ):
        parser, tags = HTMLParser(), []
        parser.handle_starttag = lambda name, attributes, tags=tags: tags.append(
            (name, dict(attributes))
        )
        parser.feed(page)
        targets = (
            urljoin(url, attributes["href"].strip())
            for name, attributes in tags
            if name == "a"
        )
        expected[urldefrag(url).url] = " ".join(
            urldefrag(target).url for target in targets if " " not in target
        )
    empty_adjacency = {
        target: "" for links in expected.values() for target in links.split()
    }
    assert (
        collect_by_key(extract_link_graph(spark, str(data_dir)))
        == empty_adjacency | expected
    )


def test_empty_input_produces_empty_graph(spark, tmp_path):
    assert (
        collect_sorted_rows(extract_link_graph(spark, write_crawl_dataset(tmp_path)))
        == []
    )
