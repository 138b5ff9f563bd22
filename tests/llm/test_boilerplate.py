import html
import random
from collections import Counter, defaultdict

import pytest

from tallyhouse.llm import boilerplate, queries
from tallyhouse.llm.support.web import extract_host, extract_visible_text
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    run_reference_query,
    create_edge_case_documents,
    collect_rows,
)
from tests.support import assert_same_rows


def reference_remove_boilerplate(hosts, texts, ratio, min_pages):
    def strip_line(line):
        return line.strip(" \t\r")

    page_counts = Counter(hosts)
    pages_by_host_line = defaultdict(list)
    for host, text in zip(hosts, texts):
        lines = frozenset(filter(None, map(strip_line, (text or "").split("\n"))))
        for line in lines:
            pages_by_host_line[host, line].append(lines)
    boilerplate_lines = {
        (host, line)
        for (host, line), pages in pages_by_host_line.items()
        if len(pages) / page_counts[host] > ratio
        and (len(set(pages)) > 1 if min_pages is None else len(pages) >= min_pages)
    }
    return [
        text
        and "\n".join(
            line
            for line in text.split("\n")
            if (host, strip_line(line)) not in boilerplate_lines
        )
        for host, text in zip(hosts, texts)
    ]


def run_boilerplate_removal(spark, hosts, texts, **options):
    pages_df = documents(spark, texts, sources=hosts)
    rows = collect_by_doc_id(
        boilerplate.drop_boilerplate(pages_df, host="source", **options)
    )
    return [rows[doc_id]["text"] for doc_id in range(len(texts))]


def test_removes_line_only_on_hosts_where_it_is_frequent(spark):
    hosts = ["a", "a", "a", "b", "b", "b", "b"]
    texts = [
        "Home\nfirst",
        "second\n\n Home \r\nHome",
        "Home",
        "Home\nHome\nx",
        "Home",
        "y",
        None,
    ]
    assert run_boilerplate_removal(spark, hosts, texts, ratio=0.5, min_pages=2) == [
        "first",
        "second\n",
        "",
        *texts[3:],
    ]


def test_keeps_lines_on_hosts_with_one_distinct_page(spark):
    assert run_boilerplate_removal(
        spark, ["a", "b", "b"], ["only", "twice", "twice"]
    ) == ["only", "twice", "twice"]


@pytest.mark.parametrize("copies_once", [False, True])
def test_ratio_threshold_applies_to_small_hosts(spark, copies_once):
    pages = [(size, index) for size in (2, 3, 4, 99, 100) for index in range(size)]
    hosts = [f"site of {size}" for size, _ in pages]
    texts = [f"story {index}" + "\nHome" * (index < 2) for _, index in pages]
    expected = [text.removesuffix("\nHome") for text in texts[:-100]] + texts[-100:]
    assert (
        run_boilerplate_removal(spark, hosts, texts, copies_once=copies_once)
        == expected
    )


def test_duplicate_pages_lose_only_lines_shared_with_a_distinct_page(spark):
    bodies = ["a poem\nin two lines"] * 6 + ["in two lines\n\na poem ", "news"]
    assert (
        run_boilerplate_removal(spark, ["a"] * 8, [f"{body}\nHome" for body in bodies])
        == bodies
    )


def test_copies_once_preserves_heavily_duplicated_text(spark):
    bodies = ["a poem\nin two lines"] * 20 + [
        "in two lines\n\na poem ",
        "news",
        "a letter",
    ]
    texts = [f"{body}\nHome" for body in bodies] + [None, None, ""]
    hosts = [None] * len(texts)
    thresholds = {"ratio": 0.5, "min_pages": 2}
    assert run_boilerplate_removal(spark, hosts, texts, **thresholds)[:20] == [""] * 20
    assert run_boilerplate_removal(
        spark, hosts, texts, copies_once=True, **thresholds
    ) == [*bodies, None, None, ""]


@pytest.mark.parametrize("plan", ["settings", "no_broadcasts"])
@pytest.mark.parametrize(
    "ratio, min_pages", [(0.05, 3), (boilerplate.BOILERPLATE_RATIO, None)]
)
def test_matches_reference_implementation(spark, request, plan, ratio, min_pages):
    request.getfixturevalue(plan)
    rng = random.Random(4)
    hosts = rng.choices(["hot"] * 4 + [None, "b", "c", "d"], k=400)
    texts = [
        "\n".join(
            f"line {int(rng.paretovariate(0.4))}" for _ in range(rng.randrange(30))
        )
        for _ in hosts
    ]
    hosts, texts = hosts + ["b"] * 9, texts + ["line 1\nonly in copies"] * 9
    expected = reference_remove_boilerplate(hosts, texts, ratio, min_pages)
    assert (
        texts
        != expected
        == run_boilerplate_removal(
            spark, hosts, texts, ratio=ratio, min_pages=min_pages
        )
    )


def test_handles_very_long_boilerplate_only_pages(spark):
    page = "\n".join(map(str, range(30_000)))
    texts = [page, page + "\nown"]
    assert run_boilerplate_removal(
        spark, ["a", "a"], texts, ratio=0.5, min_pages=2
    ) == ["", "own"]


def test_handles_edge_case_rows(spark):
    docs_df = create_edge_case_documents(spark)
    rows = collect_rows(
        boilerplate.drop_boilerplate(docs_df, host="source", ratio=0.1, min_pages=2)
    )
    expected = Counter((row["doc_id"], row["text"]) for row in collect_rows(docs_df))
    expected[3, ""] = expected.pop((3, "one"))
    assert Counter((row["doc_id"], row["text"]) for row in rows) == expected
    counts = {
        row["doc_id"]: (row["n_lines"], row["n_dropped"], row["host"]) for row in rows
    }
    assert (counts[0], counts[3], counts[8]) == (
        (0, 0, "mine"),
        (1, 1, "mine"),
        (7, 0, "mine"),
    )


def test_handles_empty_input(spark):
    assert run_boilerplate_removal(spark, [], []) == []


def test_extracts_host_and_visible_text(spark):
    cases = [
        (
            "HTTPS://me@Www.Example.com:80/a?b",
            "<p>One <b>two</b></p> <p>&amp;lt; 3 < 4<br>five",
        ),
        (
            "//example.org#top",
            "<SCRIPT>x = '</p>'</script><!-- a\n<p> -->seen<style>p{}",
        ),
        ("/relative", None),
    ]
    pages_df = spark.createDataFrame(cases, "url string, html string")
    assert [
        tuple(row)
        for row in pages_df.select(
            extract_host("url"), extract_visible_text("html")
        ).collect()
    ] == [
        ("www.example.com", "One two\n&lt; 3 < 4\nfive"),
        ("example.org", "seen"),
        (None, None),
    ]


def test_decodes_named_and_numeric_html_entities_once(spark):
    valid = "caf&eacute; it&#8217;s &#x1F600;&#X41; &apos;&amp;amp;&amp;#65; &Omega;&hellip;"
    invalid = "R&D &; &#; &#0; &#xD800; &#1114112; &made_up; &nosuch; &"
    pages_df = spark.createDataFrame([valid, invalid], "string").select(
        extract_visible_text("value")
    )
    assert [text for (text,) in pages_df.collect()] == [html.unescape(valid), invalid]


def test_query_matches_reference_sql_on_sample_data(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    expected = run_reference_query(folder, "pages", "pages_without_boilerplate")
    assert any(row["n_dropped"] for row in expected)
    assert_same_rows(queries.pages_without_boilerplate(spark, folder), expected)
