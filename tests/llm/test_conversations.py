"""Conversation repair against trying every edit, on turns made up for the test."""

import hashlib
import itertools
import random
import re

from reelstar.llm import conversations

WHITE = " \t\n\x0b\x0c\r"


def every_repair(turns):
    """The cheapest repair by trying all edits: cost, audit and repaired lines."""
    best = None

    def go(at, cost, audit, lines, initials, inserted):
        nonlocal best
        if best and cost > best[0]:
            return
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            best = min(best or (cost, audit, lines), (cost, audit, lines))
        if inserted < 2:
            for role in ("user", "assistant"):
                go(at, cost + 5, audit + "I", lines + [f"{role}:"], initials + role[0], inserted + 1)
        if at == len(turns):
            return
        role, text, fault = turns[at]
        go(at + 1, cost + 2, audit + "D", lines, initials, 0)
        if fault in ("blank", "duplicate"):
            return
        extra = 5 if fault == "truncated" else 0
        go(at + 1, cost + extra, audit + "K", lines + [f"{role}:{text}"], initials + (role[:1] or "-"), 0)
        for new in ("user", "assistant"):
            go(at + 1, cost + extra + 1, audit + "R", lines + [f"{new}:{text}"], initials + new[0], 0)

    go(0, 0, "", [], "", 0)
    return best


def plain_report(rows):
    """Expected report and text of one conversation, given as (turn, role, text)."""
    rows = sorted(((turn, role or (" " if role is None else ""), " " if text is None else text) for turn, role, text in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, row[1].encode(), row[2].encode()))
    seen, turns = set(), []
    for _, role, text in rows:
        body = text.rstrip(WHITE)
        fault = ("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults = [fault for _, _, fault in turns]
    illegal = sum((a[0][:1] or "-") + (b[0][:1] or "-") not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    cost, audit, lines = every_repair(turns)
    return (gaps, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"), illegal, cost, audit), "\n".join(lines)


def made_up(draw, turns):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    texts = ["Yes.", "No!", "cut o", "", " \n", None, "Why?\t", "é"]
    number = lambda: None if draw.random() < 0.1 else draw.randrange(6)
    return [(number(), draw.choice(roles), draw.choice(texts)) for _ in range(turns)]


def test_repair_equals_trying_everything(spark):
    draw = random.Random(2)
    talks = {i: made_up(draw, draw.randint(1, 4)) for i in range(250)}
    talks[900] = [(0, "system", "Be kind."), (1, "user", "Hi."), (2, "assistant", "Hi!")]
    rows = [(i, *row, "clash") for i, talk in talks.items() for row in talk] + [(None, 1, "user", "Lost.", "clash")]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place string").repartition(7)
    repaired = conversations.repair(turns)
    digests = {r.conv_id: r.repaired_sha256 for r in conversations.text_digests(repaired.turns).collect()}
    found = {r.conv_id: tuple(r)[1:] for r in repaired.report.collect()}
    assert found.keys() == talks.keys()
    for i, talk in talks.items():
        report, text = plain_report(talk)
        assert found[i] == report, (i, talk)
        assert digests.get(i, hashlib.sha256(b"").hexdigest()) == hashlib.sha256(text.encode()).hexdigest()
    empty = conversations.repair(turns.limit(0))
    assert empty.report.count() == 0 and conversations.text_digests(empty.turns).count() == 0


def test_long_conversation_over_many_partitions(spark):
    rows = [("long", i, ("user", "assistant")[i % 2], f"Line {i}." if i % 1000 else "") for i in range(60_000)] + [("short", 0, "user", "Hm.")]
    turns = spark.createDataFrame(rows, "conv_id string, turn long, role string, text string").repartition(9)
    repaired = conversations.repair(turns)
    report = {r.conv_id: r for r in repaired.report.collect()}
    # Each blank user turn goes, and so does an assistant turn or a user takes its place; both cost more than 2.
    assert (report["long"].blank, report["long"].illegal, report["short"].audit) == (60, 0, "D")
    assert len(report["long"].audit.replace("I", "")) == 60_000
    lines = [f"{r.role}:{r.text}" for r in repaired.turns.where("conv_id = 'long'").orderBy("place").collect()]
    assert re.fullmatch("(ua)+", "".join(line[0] for line in lines))
    digest = conversations.text_digests(repaired.turns).where("conv_id = 'long'").first().repaired_sha256
    assert digest == hashlib.sha256("\n".join(lines).encode()).hexdigest()
