"""Tests for boilerplate detection, template extraction and removal on synthetic pages."""

import random
import re

from postmood.llm import staging
from postmood.llm.line_templates import (
    TemplateRules,
    drop_recurring_lines,
    recurring_lines,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, words
from tests.support import assert_same_rows, get_physical_plan


def generate_boilerplate_pages(count=30):
    """Return synthetic pages as (boilerplate lines, body lines) pairs."""
    rng, pages = random.Random(1), []
    for n in range(count):
        name = "".join(words(rng, 3))
        place = ("north", "south", "west")[n % 3]
        boilerplate = [
            "All rights  reserved." if n % 2 else " All rights reserved.\r",
            f"Page {n} of {count}",
            f"Posted by {name} in the {place} hall at 12:{n:02}",
        ]
        body = [
            " ".join(words(rng, 12)),
            "",
            f"Posted by {' '.join(words(rng, 7, 'bb'))}",
        ]
        pages.append(
            (
                boilerplate,
                [*body, f"{n} {n * n}", *(["Too rare to count"] * 3 * (n < 9))],
            )
        )
    return pages


def test_replaces_variable_fields_with_wildcards(spark):
    rows = [
        (n, "\n".join(body + boilerplate))
        for n, (boilerplate, body) in enumerate(generate_boilerplate_pages())
    ]
    templates_df = (
        recurring_lines(documents(spark, rows))
        .groupBy("template", "n_documents")
        .count()
    )
    expected = (
        "All rights reserved.",
        "Page <*> of <*>",
        "Posted by <*> in the <*> hall at <*>",
    )
    assert_same_rows(templates_df, [(template, 30, 30) for template in expected])


def test_drops_only_recurring_lines(spark):
    pages = generate_boilerplate_pages()
    ids = [None, 5, 5, *range(10, 7 + len(pages))]
    unchanged = [
        *enumerate([*EDGE_CASE_TEXTS, *["A text\nthat is copied whole"] * 20], 100)
    ]
    rows = [
        (n, "\n".join([lines[0], *body, *lines[1:]]))
        for n, (lines, body) in zip(ids, pages)
    ]
    rows += [
        (7, "Page 1 of 2\n" * 30_000 + "end"),
        (8, "Page 8 of 9"),
        (8, "Page 8 of 9"),
    ]
    expected = [(n, "\n".join(body)) for n, (_, body) in zip(ids, pages)] + [
        (7, "end"),
        (8, ""),
        (8, ""),
    ]
    cleaned_df = drop_recurring_lines(documents(spark, rows + unchanged))
    assert_same_rows(cleaned_df, documents(spark, expected + unchanged))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(cleaned_df))


def test_optionally_keeps_recurring_lines_in_first_document_and_its_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(staging, "MAX_BROADCAST_BYTES", 0)
    rows = [(None, "menu\nz"), (4, "menu\na"), (5, "b\nmenu"), (6, "menu\na")]
    cleaned_df = drop_recurring_lines(
        documents(spark, rows), TemplateRules(min_documents=3), True
    )
    assert_same_rows(
        cleaned_df.select("doc_id", "text"), [(None, "z"), rows[1], (5, "b"), rows[3]]
    )
