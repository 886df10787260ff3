import collections
import json

import pytest

from eventide.operators import messaging
from eventide.operators.templates import fill
from eventide.plans import messaging as plans
from tests.compare import assert_same, duck

CASES = [
    (plans.resolve_links, plans.RESOLVE_LINKS_SQL),
    (plans.link_stats, plans.LINK_STATS_SQL),
    (plans.group_stats, plans.GROUP_STATS_SQL),
    (plans.rank_within, plans.RANK_WITHIN_SQL),
    (plans.integer_avg, plans.INTEGER_AVG_SQL),
    (plans.blacklist_state, plans.BLACKLIST_STATE_SQL),
    (plans.suppress_messages, plans.SUPPRESS_MESSAGES_SQL),
    (plans.campaign_status, plans.CAMPAIGN_STATUS_SQL),
    (plans.snapshot_cohort, plans.SNAPSHOT_COHORT_SQL),
    (plans.decode_codes, plans.DECODE_CODES_SQL),
    (plans.slice_text, plans.SLICE_TEXT_SQL),
    (plans.tag_urls, plans.TAG_URLS_SQL),
    (plans.launch_campaign, plans.LAUNCH_CAMPAIGN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), sql, sf)


def test_word_count_matches_python_split(spark, sf):
    contents = duck("SELECT content FROM outbound_messages", sf)["content"]
    want = collections.Counter(t for c in contents if c is not None for t in c.split())
    got = {r.word: r.occurrences for r in plans.word_count(spark, sf).collect()}
    assert got == dict(want) and got


def test_split_words_matches_java_rules(spark, sf):
    contents = duck("SELECT message_id, content FROM outbound_messages", sf)
    want = []
    for mid, c in zip(contents["message_id"], contents["content"]):
        if c is None:
            continue
        parts = c.split(" ")
        while parts and parts[-1] == "":
            parts.pop()
        want += [(int(mid), i, w, len(w)) for i, w in enumerate(parts)]
    got = [(r.message_id, r.position, r.word, r.length) for r in plans.split_words(spark, sf).collect()]
    assert sorted(got) == sorted(want) and got


def test_normalize_amounts_matches_python_format(spark, sf):
    rows = plans.normalize_amounts(spark, sf).collect()
    assert rows
    for r in rows:
        try:
            x = float(r.raw)
            ok = x == x and abs(x) != float("inf")
        except (TypeError, ValueError):
            ok = False
        assert r.normalized == (format(x, ".2f") if ok else r.raw), r


def test_render_messages_fills_placeholders(spark, sf):
    rows = plans.render_messages(spark, sf).collect()
    assert rows and all((r.message is None) == (r.unfilled is not None) for r in rows)
    sent = [r.message for r in rows if r.message]
    assert len(sent) > len(rows) / 2 and not any("___" in m for m in sent)
    assert all("Hi " in m and "growth-team" in m for m in sent)


def test_values_are_filled_to_any_depth():
    chain = {f"v{k}": f"<___v{k + 1}___>" for k in range(3000)} | {"v3000": "end"}
    assert fill("___v0___ ___v2999___", [chain]) == ("<" * 3000 + "end" + ">" * 3000 + " <end>", None)
    assert fill("a ___x___", [{"x": "___y___"}, {"y": "___z___", "z": "___x___"}]) == (None, "x")
    assert fill("___x___ ___y___", [{"x": None}, {"x": "1"}]) == (None, "y")
    assert fill("______ ___ x ___ ___a b___ ____a b___", [{"a b": "\\1"}]) == ("______ ___ x ___ \\1 _\\1", None)


def test_campaign_decisions(spark):
    """Made-up members: five levels of placeholders, a circle, missing and broken data, and opt-outs."""
    deep = {"nickname": "___a___", "a": "___b___", "b": "___c___", "c": "___d___", "d": "Ann", "n": 1.50}
    data = [json.dumps(deep), '{"nickname":"___x___","x":"___nickname___"}', "{}", '{"nickname":null}', "[1]", '{"nickname":"N"} x',
            '{"nickname":"L"}', '{"nickname":"K","offer":"own"}', '{"nickname":"old"}', '{"nickname":"off"}', '{"nickname":"again"}']
    rows = [(k, "p", 1, 2, k, f"k{k}", d, 11) for k, d in enumerate(data)]
    rows = [*rows[:8], (8, "p", 1, 1, 8, "k8", data[8], 11), (9, "p", 1, 2, 9, "k9", data[9], 10), (10, "p", 1, 2, 10, "k7", data[10], 11)]
    members = spark.createDataFrame(rows, "member_id long, project string, group_id long, group_list_id long, "
                                    "data_index int, data_key string, data_json string, enable int")
    commands = spark.createDataFrame(
        [(1, "p", "k6", 1, 45, 1), (2, "p", "k6", 1, 44, 2), (3, "p", "k7", 1, 40, 1), (4, "p", "k7", 1, 44, 2), (5, "p", "k7", 1, 0, 3),
         (6, "p", "k0", 2, 40, 1), (7, "q", "k0", 1, 40, 1)],
        "command_id long, project string, key string, type_id int, status int, created_at long")
    found = messaging.launch_campaign(members, commands, "Hi ___nickname___, ___offer___", {"offer": "now"})
    assert {r.member_id: (r.decision, r.message) for r in found.collect()} == {
        0: ("send", "Hi Ann, now"), 6: ("blocked", None), 7: ("send", "Hi K, now"), **{k: ("incomplete", None) for k in range(1, 6)}}


def test_campaign_tables(spark, tmp_path):
    decided = spark.createDataFrame([("p", 1, "a", 1, None, "send", "hi"), ("p", 1, "b", 2, 40, "blocked", None),
                                     ("p", 1, "c", 3, None, "incomplete", None)],
                                    "project string, group_id long, data_key string, member_id long, status int, decision string, message string")
    assert messaging.store_campaign(decided, str(tmp_path / "c")).count() == 3
    assert [r.message for r in spark.read.parquet(str(tmp_path / "c/outbox")).collect()] == ["hi"]
    assert [(r.data_key, r.status) for r in spark.read.parquet(str(tmp_path / "c/audit")).collect()] == [("b", 40)]
