"""Moderation rules on small, hand-built record sets (all texts and names are made up)."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from streamfold.operators import decode, moderation, state
from streamfold.plans.chat import delivered
from tests.records_builder import block, censor, frame, message, record


def _moderate(spark, rows):
    recs = frame(spark, rows)
    judged = moderation.moderate(
        decode.chat_messages(recs, dedupe=False),
        decode.valid_block_actions(decode.block_actions(recs)),
        decode.valid_censor_actions(decode.censor_actions(recs)),
    )
    return {r.id: r for r in moderation.outcome_of(judged).collect()}


# A garden club's chat, made up for this test. Rules change between and after the messages they touch.
GARDEN = [
    message(1, "seeds", "ines", "tomas", "Are the blasted slugs back?"),
    censor(2, "blasted"),
    block(3, "tomas", "rita"),
    message(4, "swap", "rita", "tomas", "Want to swap tomatoes"),
    message(5, "swap-open", "rita", "ines", "Tomas ignores me, want my tomatoes? BLASTED slugs!"),
    censor(6, "tomatoes"),
    message(7, "answer", "tomas", "rita", "tomatoes: no, thanks"),
    block(8, "tomas", "rita", "unblock"),
    block(9, "ines", "tomas"),
    censor(10, "blasted", "remove"),
    message(11, "late", "rita", "tomas", "So tomatoes after all, blasted weather"),
    message(12, "gate", "tomas", "ines", "Who left the gate open"),
]


def test_each_message_is_judged_by_the_rules_in_force_when_it_arrived(spark):
    out = _moderate(spark, GARDEN)
    assert {k: r.outcome for k, r in out.items()} == {
        "seeds": "forwarded", "swap": "blocked", "swap-open": "censored", "answer": "censored",
        "late": "censored", "gate": "blocked",
    }
    assert out["swap-open"].content_after == "Tomas ignores me, want my tomatoes? ******* slugs!"
    assert out["answer"].content_after == "********* no, thanks"
    assert out["late"].content_after == "So ******** after all, blasted weather"


def test_state_left_after_the_last_action(spark):
    recs = frame(spark, GARDEN)
    blocks = decode.valid_block_actions(decode.block_actions(recs))
    assert {(r.blocker, r.blocked) for r in state.block_state(blocks).collect()} == {("ines", "tomas")}
    assert {r.owner: r.n_blocked for r in state.block_lists(blocks).collect()} == {"ines": 1, "tomas": 0}
    words = state.censor_dictionary(decode.valid_censor_actions(decode.censor_actions(recs)))
    assert [r.word_key for r in words.collect()] == ["tomatoes"]


def _masked(spark, words, texts):
    rows = [censor(i + 1, w) for i, w in enumerate(words)]
    rows += [message(100 + i, f"t{i}", "a", "b", t) for i, t in enumerate(texts)]
    out = _moderate(spark, rows)
    return [out[f"t{i}"].content_after for i in range(len(texts))]


def test_masking_edge_cases(spark):
    texts = ["SPAM!", '"spam",', "(spam)", "spammer", "spam,spam", "спам", "  a  spam\tb ", "  a  b ",
             "a spam", "a\u0085spam", "a\u001cspam", "", "..."]
    got = _masked(spark, ["spam", "спам"], texts)
    assert got == ["*****", "*******", "(spam)", "spammer", "spam,spam", "********", "a **** b", "  a  b ",
                   "a ****", "a ****", "a\u001cspam", "", "..."]


def test_case_folding_of_dictionary_words(spark):
    # İ folds to i and a final Σ to σ, code point by code point; ß stays.
    got = _masked(spark, ["İstanbul", "ΟΔΟΣ", "straße"], ["istanbul!", "οδοσ", "STRASSE straße"])
    assert got == ["*********", "********", "STRASSE *******"]


def test_block_rules(spark):
    rows = [
        block(1, "a", "b"), block(2, "a", "b"),                 # block twice: still blocked
        block(3, "c", "d"), block(4, "c", "d", "mute"), block(5, "c", "d", "UNBLOCK"),
        block(6, "e", "f", "unblock"),                           # only an unblock: empty list
        block(7, "g", "h", "report"),                            # only invalid: no list
        block(8, "x", "y", key="k"),                             # owner is the record key
        message(9, "m1", "a", "b", "hi"),                        # a blocks b; a writes to b
        message(10, "m2", "b", "a", "hi"),
        message(11, "m3", "y", "k", "hi"),
        message(12, "m4", "y", "x", "hi"),
    ]
    recs = frame(spark, rows)
    valid = decode.valid_block_actions(decode.block_actions(recs))
    pairs = {(r.blocker, r.blocked): r.blocked_at for r in state.block_state(valid).collect()}
    assert pairs == {("a", "b"): 1708368002, ("c", "d"): 1708368003, ("k", "y"): 1708368008}
    lists = {r.owner: r.n_blocked for r in state.block_lists(valid).collect()}
    assert lists == {"a": 1, "c": 1, "e": 0, "k": 1}
    out = _moderate(spark, rows)
    assert [out[m].outcome for m in ["m1", "m2", "m3", "m4"]] == ["forwarded", "blocked", "blocked", "forwarded"]


def test_dictionary_rules(spark):
    rows = [censor(1, "Spam"), censor(2, "SPAM"), censor(3, "Eggs"), censor(4, "eGGS", "remove"),
            censor(5, "ham", key="admin"), censor(6, "spam!"),
            message(7, "m1", "a", "b", "spam eggs ham spam!")]
    recs = frame(spark, rows)
    d = {(r.owner, r.word_key): r.word for r in state.censor_dictionary(
        decode.valid_censor_actions(decode.censor_actions(recs))).collect()}
    assert d == {("global", "spam"): "SPAM", ("admin", "ham"): "ham", ("global", "spam!"): "spam!"}
    out = _moderate(spark, rows)
    # "spam!" trims to "spam"; the entry "spam!" can never match a trimmed token.
    assert out["m1"].content_after == "**** eggs ham *****"


def test_copies_of_a_record_count_once(spark):
    rows = [censor(1, "x"), message(2, "m1", "a", "b", "x y")]
    rows.append(rows[-1])
    recs = frame(spark, rows)
    judged = moderation.moderate(decode.chat_messages(recs, dedupe=False),
                                 decode.valid_block_actions(decode.block_actions(recs)),
                                 decode.valid_censor_actions(decode.censor_actions(recs)))
    assert delivered(judged).count() == 1


def test_action_and_message_in_the_same_millisecond(spark):
    # Actions sort before messages that arrive at the same time (topic name order).
    rows = [block(5, "b", "a"), message(5, "m1", "a", "b", "hi"), censor(5, "yo"), message(5, "m2", "c", "d", "yo")]
    out = _moderate(spark, rows)
    assert out["m1"].outcome == "blocked"
    assert out["m2"].content_after == "**"


def test_malformed_values_are_rejected_and_reported(spark):
    # Values made up for the test: each is one kind of malformed or odd JSON.
    cases = {
        "{invalid json}": False, "[]": False, "{'id':'a'}": False, '{"id":"a","timestamp":"5"}': False,
        '{"timestamp":1.5}': False, "": False, '{"id":5}': False, '{"id":"a"} x': False,
        "null": True, "{}": True, '{"id":"a","x":1}': True, '{"id":"a","id":"b"}': True,
        '{"ID":"a"}': True, ' {"id":"a"} \n': True, '{"id":null}': True,
    }
    rows = [record("messages", "k", v, i + 1) for i, v in enumerate(cases)]
    recs = frame(spark, rows)
    ok = {r.offset for r in decode.chat_messages(recs).collect()}
    bad = {r.offset for r in decode.malformed_chat_records(recs).collect()}
    assert ok == {i + 1 for i, v in enumerate(cases.values()) if v}
    assert bad == {i + 1 for i, v in enumerate(cases.values()) if not v}
    ids = {r.offset: r.id for r in decode.chat_messages(recs).collect()}
    assert ids[list(cases).index('{"id":"a","id":"b"}') + 1] == "b"
    assert ids[list(cases).index('{"ID":"a"}') + 1] == "a"
    assert ids[list(cases).index("null") + 1] == ""


def test_invalid_actions_change_nothing_and_are_listed(spark):
    rows = [block(1, "a", "b", "Block"), block(2, "a", "b", "unblock "), block(3, "a", "b", ""),
            censor(4, "w", "ADD"), censor(5, "w", "delete")]
    recs = frame(spark, rows)
    listed = decode.invalid_actions(decode.block_actions(recs), decode.censor_actions(recs))
    assert listed.count() == 5
    assert decode.valid_block_actions(decode.block_actions(recs)).count() == 0
    assert decode.valid_censor_actions(decode.censor_actions(recs)).where(F.lit(True)).count() == 0


@pytest.mark.parametrize("bucket_reports", [100_000, 5])
def test_actions_count_from_the_report_that_reaches_them(spark, bucket_reports):
    pick = random.Random(3)
    start = dt.datetime(2026, 3, 2)
    reports = [(start + dt.timedelta(seconds=60 * k), "t", k % 2, max(-1, 10 * k - pick.choice([5, 20, 300]))) for k in range(60)]
    acts = [("t", p, o, start) for p in (0, 1, 2) for o in range(0, 640, 7)]
    got = moderation.as_applied(
        spark.createDataFrame(acts, "topic string, partition int, offset long, arrival timestamp"),
        spark.createDataFrame(reports, "ts timestamp, topic string, partition int, applied_up_to long"), bucket_reports)
    expected = {(p, o): min(seen) for _, p, o, _ in acts if (seen := [ts for ts, _, q, upto in reports if q == p and upto >= o])}
    assert {(r.partition, r.offset): r.arrival for r in got.collect()} == expected


def test_the_plan_does_not_grow_with_the_dictionary(spark):
    def expressions(n_words):
        recs = frame(spark, [censor(n, f"word{n}") for n in range(n_words)] + [message(n_words, "m", "a", "b", "a word1 here")])
        censors = decode.valid_censor_actions(decode.censor_actions(recs))
        masked = moderation.censor(decode.chat_messages(recs), moderation.dictionary_intervals(censors), ["offset"])
        assert masked.first().content_masked == "a ***** here"
        return masked._jdf.queryExecution().analyzed().toString().count("struct(")

    assert expressions(40) == expressions(4)


def test_words_that_share_a_slot_of_the_lookup_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(moderation, "LOOKUP_SLOTS", 1)
    out = _moderate(spark, GARDEN)
    assert out["swap-open"].content_after == "Tomas ignores me, want my tomatoes? ******* slugs!"
    assert out["late"].content_after == "So ******** after all, blasted weather"
