"""The secret scan on made-up credentials and strings that only look like them."""

from __future__ import annotations

import hashlib
import random

import pytest

from tabulon.llm import secret_scan


def finding(seed: int) -> tuple[str, str, int]:
    """A made-up text with a credential (1) or a look-alike (0)."""
    rng = random.Random(seed)
    digest = hashlib.sha1(str(seed).encode()).hexdigest()
    around = [" ".join("".join(rng.choices("aeioulnrst", k=5)) for _ in range(6)) for _ in range(2)]
    kinds = [(1, f'token = "{digest}"'), (1, f"password={digest[:20]}"), (0, f"commit {digest}"), (0, f"order {int(digest, 16) % 10**16:016d}"), (0, "get_user_name_2")]
    label, text = kinds[seed % len(kinds)]
    return f"{around[0]} {text} {around[1]}", "web", label


@pytest.fixture(scope="module")
def findings(spark):
    return spark.createDataFrame([finding(i) for i in range(400)], "text string, source string, label int")


def test_held_out_findings(spark, findings, odd_documents):
    rows = [(i, *finding(i)) for i in range(1000, 1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, label int")
    judged = secret_scan.scan(docs, findings).collect()
    label = {row[0]: row[3] for row in rows}
    assert len(judged) == 160  # identifiers of 15 characters are no candidates
    assert sum(row.is_secret == bool(label[row.doc_id]) for row in judged) >= 155


def test_candidates_and_their_neighbours(spark):
    text = 'set the api_key="Abc123def456ghi789" now\n0123456789abcdef== end words_without_any_digit'
    docs = spark.createDataFrame([(1, text, None), (2, None, "a"), (3, "", "b")], "doc_id long, text string, source string")
    found = [(r.doc_id, r.word, r.candidate, r.neighbours) for r in secret_scan.candidates(docs).orderBy("word").collect()]
    assert found == [(1, 2, "Abc123def456ghi789", ["set", "the", "apikey", "now"]), (1, 4, "0123456789abcdef==", ["apikeyAbcdefghi".lower(), "now", "end"])]


def test_every_candidate_of_a_word(spark):
    # Made-up address and token.
    text = "see https://api.example.com/v1/users/12345/files?token=ghp_16C7e42F292c6912E7&again=ghp_16C7e42F292c6912E7 now"
    docs = spark.createDataFrame([(1, text, None)], "doc_id long, text string, source string")
    found = [(r.word, r.part, r.candidate, r.neighbours) for r in secret_scan.candidates(docs).orderBy("part").collect()]
    token = "ghp_16C7e42F292c6912E7"
    assert found == [
        (1, 0, "com/v1/users/12345/files", ["see", "httpsapiexample", "now"]),
        (1, 1, token, ["see", "token", "now"]),
        (1, 2, token, ["see", "again", "now"]),
    ]


def test_values_of_credential_names_are_candidates(spark):
    # Made-up credentials.
    text = '''password=Tr0ub4dor&3 then password=CorrectHorseBatteryStaple, {"secret":"a,b;c)","token":"x"} pwd: hunter2. key = 'q&r=1' ?token=abc&user=5 key: "" end'''
    docs = spark.createDataFrame([(1, text, None)], "doc_id long, text string, source string")
    found = [r.candidate for r in secret_scan.candidates(docs).orderBy("word", "part").collect()]
    assert found == ["Tr0ub4dor&3", "CorrectHorseBatteryStaple", "a,b;c)", "x", "hunter2", "q&r=1", "abc"]


def test_odd_documents(odd_documents, no_documents, findings):
    assert secret_scan.scan(odd_documents, findings).count() == 0
    assert secret_scan.scan(no_documents, findings).count() == 0
