"""Visits, item responses and JSON lines on small inputs. All devices, items and lines are made up."""

import json
import random

import pytest

from shoppulse.operators import behaviour, logs
from tests import cases

DAY = 86_400_000


def test_visits_agree_with_a_plain_loop(spark):
    pick = random.Random(8)
    lines, views = [], []
    for _ in range(600):
        mid, day = pick.choice(["hot", "hot", "a", "b"]), pick.randrange(3)
        ts = day * DAY + pick.choice([0, 5, DAY - 5, pick.randrange(DAY), 1_800_000, 3_600_000])
        views.append((mid, ts, len(lines), f"p{len(lines) % 7}"))
        lines.append(json.dumps({"common": {"mid": mid}, "page": {"page_id": views[-1][3]}, "ts": ts}))
    expected = []
    for mid in ("hot", "a", "b"):
        session = []
        for view in [*sorted(view for view in views if view[0] == mid), None]:
            if session and (view is None or view[1] - session[-1][1] > 1_800_000):
                expected.append((mid, session[0][1], session[-1][1], len(session), session[0][3], session[-1][3]))
                session = []
            session.append(view)
    found = behaviour.device_sessions(cases.records(spark, lines).union(cases.records(spark, lines)))  # each delivered twice
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_actions_count_from_the_display_on(spark):
    def line(mid, ts, **sections):
        return json.dumps({"common": {"mid": mid}, "ts": ts, **{k: [{"item_type": "sku_id", "item": item} for item in v] for k, v in sections.items()}})

    lines = [
        line("early", 1, actions=["x"]), line("early", 2, displays=["x", "x"]),
        line("same", 5, displays=["x"], actions=["x"]), line("late", 5, displays=["x"]), line("late", 6, actions=["x", "unseen"]),
        line("other", 1, displays=["y"]), '{"common":{"mid":"odd"},"ts":1,"displays":["text",{"item_type":"sku_id","item":7},{"item_type":"other","item":"x"}]}',
    ]
    assert sorted(map(tuple, behaviour.item_display_response(cases.records(spark, lines)).collect())) == [("x", 4, 3, 2), ("y", 1, 1, 0)]


@pytest.mark.parametrize(
    ("line", "kind"),
    [
        ('{"a":1,"a":2}', "object"), (' {"a":{"b":[{}]}}\r\n', "object"), ('{"a":1} {"b":2}', "bad_json"), ('{"a":1},{"b":2}', "bad_json"),
        ('{"a":1}]{"b":2}', "bad_json"), ('{"a":1}} {}', "bad_json"), ("{} x", "bad_json"), ("[1] [2]", "bad_json"), ("[{}]", "not_object"), ("null", "not_object"),
        ('"x"', "not_object"), ("1,2", "bad_json"), ("-1.5e3", "not_object"), (" \t", "empty"), ("ping", "bad_json"),
    ],
)
def test_lines_are_judged_whole(spark, line, kind):
    assert logs.with_document(cases.records(spark, [line])).first().kind == kind
