"""Moderation and state folds compared with a sequential Python fold over the same records."""

from __future__ import annotations

import os

import pytest

from streamfold.plans import chat
from tests import reference_model as model

TABLE_SETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=TABLE_SETS)
def case(request, data_root):
    tables = os.path.join(data_root, request.param)
    records = model.load_records(os.path.join(tables, "chat_records.parquet"))
    return tables, model.moderate(records)


def test_moderation_audit_matches_sequential_fold(spark, case):
    tables, expected = case
    got = {(r.partition, r.offset): (r.outcome, r.content_after)
           for r in chat.moderation_audit(spark, tables).collect()}
    want = {k: (v[0], v[2]) for k, v in expected["audit"].items()}
    assert got == want


def test_moderate_messages_delivers_unblocked_masked(spark, case):
    tables, expected = case
    rows = chat.moderate_messages(spark, tables).collect()
    got = {(r.partition, r.offset): (r.key, r.content) for r in rows}
    want = {k: (v[1]["to"], v[2]) for k, v in expected["audit"].items() if v[0] != "blocked"}
    assert got == want
    assert len(rows) == len(got)


def test_blocked_messages_name_the_deciding_block(spark, case):
    tables, expected = case
    got = {(r.partition, r.offset): r.block_offset for r in chat.blocked_messages_asof(spark, tables).collect()}
    want = {k: v[4] for k, v in expected["audit"].items() if v[0] == "blocked"}
    assert got == want


def test_block_state_is_last_action_per_pair(spark, case):
    tables, expected = case
    got = {(r.blocker, r.blocked): (r.blocked_at, r.last_offset) for r in chat.block_state(spark, tables).collect()}
    want = {p: (v[1], v[2]) for p, v in expected["blocks"].items() if v[0] == "block"}
    assert got == want


def test_censor_dictionary_keeps_latest_spelling(spark, case):
    tables, expected = case
    got = {(r.owner, r.word_key): (r.word, r.added_at) for r in chat.censor_dictionary(spark, tables).collect()}
    want = {(o, k): v for o, entries in expected["dictionaries"].items() for k, v in entries.items()}
    assert got == want


def test_changelogs_follow_every_accepted_action(spark, case):
    tables, expected = case
    got = {(r.partition, r.offset): (r.owner, r.action, r.list_size)
           for r in chat.block_list_changelog(spark, tables).collect()}
    assert got == expected["block_changelog"]
    got = {r.offset: (r.owner, r.word, r.action, r.dict_size)
           for r in chat.dictionary_changelog(spark, tables).collect()}
    assert got == expected["dict_changelog"]


def test_most_masked_words_counts_tokens_and_messages(spark, case):
    tables, expected = case
    tokens, messages = {}, {}
    for outcome, _, _, hits, _ in expected["audit"].values():
        for k in hits:
            tokens[k] = tokens.get(k, 0) + 1
        for k in set(hits):
            messages[k] = messages.get(k, 0) + 1
    got = {r.word_key: (r.n_tokens, r.n_messages) for r in chat.most_masked_words(spark, tables).collect()}
    assert got == {k: (tokens[k], messages[k]) for k in tokens}


def test_replay_diff_lists_messages_judged_differently_by_final_state(spark, case):
    tables, expected = case
    final_blocks = {p for p, v in expected["blocks"].items() if v[0] == "block"}
    final_dict = set(expected["dictionaries"].get("global", {}))
    want = set()
    for coords, (outcome, d, _, _, _) in expected["audit"].items():
        if (d["to"], d["from"]) in final_blocks:
            final = "blocked"
        else:
            final = "censored" if model.mask(d["content"], lambda k: k in final_dict)[1] else "forwarded"
        if final != outcome:
            want.add((*coords, outcome, final))
    got = {(r.partition, r.offset, r.outcome_asof, r.outcome_final)
           for r in chat.moderation_replay_diff(spark, tables).collect()}
    assert got == want


def test_large_dictionary_path_gives_the_same_outcomes(spark, case, monkeypatch):
    # Force the exploded-token join used when the dictionary is too large for an inline lookup.
    from streamfold.operators import moderation

    monkeypatch.setattr(moderation, "INLINE_INTERVAL_ROWS", 0)
    tables, expected = case
    got = {(r.partition, r.offset): (r.outcome, r.content_after)
           for r in chat.moderation_audit(spark, tables).collect()}
    want = {k: (v[0], v[2]) for k, v in expected["audit"].items()}
    assert got == want
