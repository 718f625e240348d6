from pathlib import Path

from gradtrail.catalog import get_named_queries, get_sql_dependencies


def test_docs_list_every_query_with_its_docstring():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [
        name
        for name, query in get_named_queries().items()
        if f"| `{name}` | {query.__doc__} |" not in docs_text
    ] == []


def test_sql_dependencies_are_topologically_sorted():
    assert get_sql_dependencies("overlap_merge") == [
        "detail_rows",
        "spells",
        "bout_rollup",
        "bout_families",
    ]
