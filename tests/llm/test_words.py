"""Letter case, and how documents become sets of word runs."""

from __future__ import annotations

import contextlib
import io

from kulima.llm import near_copies, words


def test_only_the_letters_a_to_z_change_case(spark):
    texts = ["AZ az [`{", "ÉCOLE Éa Σ İI", "", None, "\U0001f600 Q\n"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in df.select(words.lower_ascii(df["text"])).collect()]
    assert got == ["az az [`{", "École Éa Σ İi", "", None, "\U0001f600 q\n"]


def test_documents_become_sets_without_python_workers(spark):
    docs = spark.createDataFrame([(1, "A b c")], "doc_id long, text string")
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        near_copies._shingled(docs, 2).explain()
    assert "Project" in plan.getvalue() and "Arrow" not in plan.getvalue()
