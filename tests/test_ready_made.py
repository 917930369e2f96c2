"""Tests that the documentation lists all built-in queries."""

import re
from pathlib import Path

from stridelake.ready_made import discover_queries


def test_docs_list_every_query_with_its_docstring_summary():
    markdown = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    documented_summaries = dict(
        re.findall(r"^\| `(\w+)` \| (.*) \|$", markdown, re.MULTILINE)
    )
    assert documented_summaries == {
        name: query.__doc__.splitlines()[0]
        for name, query in discover_queries().items()
    }
