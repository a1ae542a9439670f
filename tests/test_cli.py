"""The command-line runner finds every job and only jobs."""

from __future__ import annotations

from tabulon.__main__ import jobs, main


def test_jobs_are_discovered():
    found = jobs()
    for name in ("precision_at_k", "sales_clean", "forest_train_score", "formula_regression", "scores_export"):
        assert name in found
    assert "slot_table" not in found and "clean_sales" not in found


def test_list(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(listed) and "top_scores" in listed
