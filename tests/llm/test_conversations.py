"""Samples of conversations: budgets, context and loss masks, and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import pytest
from hypothesis import given, strategies as st

from crashlens.llm import conversations
from tests.llm.conftest import prose

SCHEMA = "conv_id long, turn long, role string, text string"
PARTS = st.lists(st.sampled_from(["\\", "### ", "User: ", "</turn>", "\n", '"', "a", "#", " "]), max_size=12)


@pytest.fixture(scope="module")
def ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@given(st.lists(st.tuples(st.sampled_from(["user", "tool_call", "", 'A "b": </turn>\n', "USER"]), PARTS.map("".join))))
def test_turns_read_back_as_written(turns):
    sample = "".join(conversations.write_head(role) + conversations.escape(text) + conversations.END for role, text in turns)
    assert list(conversations.read_turns(sample)) == turns


def made_up(conv: int, turns: int, system: bool, words: int = 40) -> list[tuple]:
    """A conversation that is made up for the tests."""
    rng = random.Random(conv)
    roles = ["system"] * system + ["user", "assistant"] * turns
    return [(conv, i, role, prose(rng.randrange(99), "en", rng.randrange(words))) for i, role in enumerate(roles[:turns])]


def test_samples_keep_budget_context_and_mask(spark, ranks_file, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK", 16)
    rows = made_up(1, 3, True) + made_up(2, 90, True) + made_up(3, 70, False) + made_up(4, 1, True)
    samples = defaultdict(list)
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    for row in conversations.format_conversations(table, ranks_file, budget=600, history=150).collect():
        samples[row.conv_id].append(row)
    assert len(samples[1]) == 1 and len(samples[2]) > 5
    for conv, parts in samples.items():
        given_turns = [(role, text) for c, _, role, text in rows if c == conv]
        read, learned = [], []
        for sample in sorted(parts, key=lambda row: (row.block, row.sample)):
            turns = list(conversations.read_turns(sample.text))
            context = turns[:sample.repeated]
            assert sample.tokens <= 600
            if read:  # context: the system turn, then the turns just before
                recent = context
                if given_turns[0][0] == "system":
                    assert context[0] == given_turns[0]
                    recent = context[1:]
                assert recent == read[len(read) - len(recent):] and recent
            read += turns[sample.repeated:]
            learned += [conversations.unescape(sample.text[span.start:span.end]) for span in sample.loss]
        assert read == given_turns
        assert learned == [text for role, text in given_turns if role == "assistant" and text]


def test_digests_equal_those_of_the_rows(spark, ranks_file):
    long = prose(1, "de", 30_000)  # far above the budget
    rows = made_up(1, 30, True) + [(2, 0, "user", None), (2, 1, None, "x"), (2, None, "assistant", ""),
                                   (3, 0, "assistant", long), (3, 0, "assistant", long), (3, 0, "system", "### User: "),
                                   (None, 5, "user", " " * 300_000), (5, 10 ** 15, "user", "a"), (5, 3, "assistant", "\\</turn>")]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS block", "'x' AS kind", "2 AS sample")
    found = conversations.digest_samples(conversations.format_conversations(table, ranks_file, budget=900)).collect()
    assert len(found) == 5
    for row in found:
        turns = sorted((turn is not None, turn or 0, role != "system", role or "", text or "")
                       for conv, turn, role, text in rows if conv == row.conv_id)
        said = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        learned = "".join(text for *_, role, text in turns if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(turns), hashlib.sha256(said.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert row.formatted_chars > len(said)


def test_no_conversations(spark, ranks_file):
    samples = conversations.format_conversations(spark.createDataFrame([], SCHEMA), ranks_file)
    assert samples.count() == 0 and conversations.digest_samples(samples).count() == 0
