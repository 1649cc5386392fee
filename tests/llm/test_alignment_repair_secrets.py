"""Token alignment, conversation repair and the secret scan against plain versions of what they compute."""

import hashlib
import heapq
import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tidemark.llm import conversation_repair, secret_scan, token_alignment

CLASHING = "doc_id bigint, text string, block bigint, number bigint, clauses string, id bigint"


def documents(spark, texts: list):
    return spark.createDataFrame([(i, text, 1, 1, "x", 2) for i, text in texts], CLASHING).repartition(3)


# ---------------------------------------------------------------- token alignment


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return str(Path(folder) / "byte_bpe_50k.json"), str(Path(folder) / "piece_bpe_32k.model")


def walked(first: list[tuple[int, bytes]], second: list[tuple[int, bytes]]) -> tuple[str, list[tuple[int, int]]]:
    """Groups and links by walking both token lists side by side."""
    groups, links, i, j = [], [], 0, 0
    while i < len(first):
        a, b, ends = [i], [j], [len(first[i][1]), len(second[j][1])]
        links.append((first[i][0], second[j][0]))
        while ends[0] != ends[1]:
            side = ends[0] > ends[1]
            (b if side else a).append((b if side else a)[-1] + 1)
            ends[side] += len((second[b[-1]] if side else first[a[-1]])[1])
            links.append((first[a[-1]][0], second[b[-1]][0]))
        groups.append(",".join(str(first[x][0]) for x in a) + "|" + ",".join(str(second[x][0]) for x in b))
        i, j = a[-1] + 1, b[-1] + 1
    return ";".join(groups), links


def test_alignment_equals_a_walk_along_both_token_lists(spark, tokenizers):
    draw = random.Random(4)
    parts = ["word", "Words", " ", "  ", "\n", "\t", "'s", "1234", "é", "日本", "😀", " ", "　", " ", "...", "<|endoftext|>", "<s>", "\x00", "\x85"]
    texts = [(i, "".join(draw.choices(parts, k=draw.randint(1, 30)))) for i in range(300)]
    texts += [(900, None), (901, ""), (902, " "), (903, "one▁two"), (904, "a long text " * 50_000), (905, "same"), (905, "same"), (None, "no id")]
    aligned = token_alignment.align_tokens(documents(spark, texts), *tokenizers)
    totals = {(r.block, r.number): r for r in token_alignment.link_totals(aligned).collect()}
    rows = aligned.filter("number >= 0").collect()
    assert len(rows) == len(totals) == len(texts)

    words = token_alignment.WordAlignments(Path(tokenizers[0]).read_text(encoding="utf-8"), Path(tokenizers[1]).read_bytes())
    expected, count = {}, Counter()
    for text in {text for _, text in texts}:
        first = [(i, words.first_bytes[i]) for i in words.first.encode(f" {text}", add_special_tokens=False).ids] if text else []
        second = [(i, words.second_bytes[i]) for i in words.second.encode(text)] if text else []
        spelled = all(b"".join(t[1] for t in side) == f" {text}".encode() for side in (first, second))
        groups, links = walked(first, second) if text and spelled else ("", [])
        expected[text] = len(first) if links else 0, len(second) if links else 0, groups, links
    for _, text in texts:
        count.update(expected[text][3])
    best = Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)

    text_of = {i: text for i, text in texts}
    for row in rows:
        n_first, n_second, groups, links = expected[text_of[row.doc_id]]
        total = totals[row.block, row.number]
        assert (row.n_first, row.n_second, row.groups, row.n_links) == (n_first, n_second, groups, len(links)), repr(text_of[row.doc_id][:80])
        assert row.n_groups == (groups.count(";") + 1 if groups else 0)
        assert (total.n_best, total.count_sum) == (sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links))
    assert expected["one▁two"][2] == ""


def test_alignment_of_no_texts(spark, tokenizers):
    aligned = token_alignment.align_tokens(documents(spark, []), *tokenizers)
    assert aligned.count() == token_alignment.link_totals(aligned).count() == 0


def test_pointers_end_at_the_last_token_of_a_group():
    first, second = token_alignment.overlap_groups(np.array([2, 4, 6, 7, 9]), np.array([3, 6, 9]))
    assert first.tolist() == [1, 1, 1, 2, 2] and second.tolist() == [1, 1, 2]


# ---------------------------------------------------------------- conversation repair


def cheapest(turns: list[tuple]) -> tuple[int, str, list[str]]:
    """The cheapest edits by a search over whole edit sequences, the alphabetically first of equals."""
    after = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
    names = {"u": "user", "a": "assistant"}
    heap, seen, found = [(0, "", 0, "", [])], set(), []
    while heap:
        cost, edits, at, state, lines = heapq.heappop(heap)
        if (at, state) in seen:
            continue
        seen.add((at, state))
        if at == len(turns) and state in ("", "a"):
            found.append((cost, edits, lines))
        for initial, target in after[state].items():
            if initial in names:
                heapq.heappush(heap, (cost + 2, edits + "I", at, target, [*lines, names[initial] + ":"]))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, state, lines))
            if fault in ("blank", "duplicate"):
                continue
            extra = fault == "truncated"
            for initial, target in after[state].items():
                if role[:1] == initial:
                    heapq.heappush(heap, (cost + extra, edits + "K", at + 1, target, [*lines, f"{role}:{text}"]))
                elif initial in names:
                    heapq.heappush(heap, (cost + extra + 2, edits + "R", at + 1, target, [*lines, f"{names[initial]}:{text}"]))
    return min(found)


def with_faults(turns: list[tuple]) -> list[tuple]:
    seen, found = set(), []
    for role, text in turns:
        solid = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else None if solid[-1] in ".!?" else "truncated"
        seen.add((role, text))
        found.append((role, text, fault))
    return found


def test_repairs_equal_a_search_over_all_edits(spark):
    draw = random.Random(8)  # made-up conversations with broken turns
    texts = ["Yes.", "No!", "cut off", "", " \n", "Why? ", "Sure.\n"]
    made = {i: [(draw.choice(["user", "assistant", "system", "tool"]), draw.choice(texts)) for _ in range(draw.randint(1, 12))] for i in range(400)}
    made[500] = [(draw.choice(["user", "assistant"]), f"{i}.") for i in range(3000)]
    rows = [(i, n, role, text, "clash") for i, turns in made.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, fault string").repartition(5)
    repairs = conversation_repair.repair_conversations(turns)
    got = {r.conv_id: r for r in conversation_repair.summarize_repairs(repairs).collect()}
    assert got.keys() == made.keys()
    for i, original in made.items():
        judged = with_faults(original)
        cost, audit, lines = cheapest(judged)
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        faults = Counter(fault for _, _, fault in judged)
        assert (got[i].cost, got[i].audit, got[i].repaired_sha256) == (cost, audit, digest)
        assert (got[i].blank, got[i].duplicate, got[i].truncated, got[i].gaps) == (faults["blank"], faults["duplicate"], faults["truncated"], 0)
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(original, original[1:])]
        assert got[i].illegal == sum(pair not in ("su", "ua", "au") for pair in pairs)


def test_decided_edits_leave_a_long_conversation_early():
    repair, written = conversation_repair.Repair(), 0
    for i in range(5000):
        role = "user" if i % 2 == 0 or i % 7 == 0 else "assistant"
        repair.add((i,), role, None)
        written += len(repair.decided())
        undecided = len(repair._path(next(iter(repair.survivors.values()))[1]))
        assert undecided < 200
    assert written > 4500


def test_odd_turns(spark):
    schema = "conv_id string, turn bigint, role string, text string"
    rows = [("a", None, "user", "Hi."), ("a", 3, "assistant", "Yes."), ("a", 7, None, None), (None, 1, "user", "One."), (None, 1, "user", "One.")]
    got = {r.conv_id: r for r in conversation_repair.summarize_repairs(
        conversation_repair.repair_conversations(spark.createDataFrame(rows, schema))).collect()}
    assert (got["a"].gaps, got["a"].blank, got["a"].audit) == (3, 1, "KKD")
    assert (got[None].duplicate, got[None].audit) == (1, cheapest(with_faults([("user", "One.")] * 2))[1])
    assert conversation_repair.repair_conversations(spark.createDataFrame([], schema)).count() == 0


# ---------------------------------------------------------------- secret scan

# Each general kind as a plain pattern, with the group that must be long enough and its length.
PLAIN = [(re.compile(r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""".replace(
    "(?:password|passwd|secret|token|api_?key)", "(?ai:password|passwd|secret|token|api_?key)")), 2, 12),
    (re.compile("AKIA[A-Z0-9]+"), 0, 18), (re.compile("[0-9a-f]+"), 0, 16)]


def test_secrets_equal_plain_patterns(spark):
    draw = random.Random(6)  # made-up strings that look like credentials
    parts = ["password", "PassWd", "secret", "Token", "api_key", "apikey", "=", ":", " ", '"', "'", "AKIA", "ABC123XYZ", "deadbeef", "0123456789abcdef", "é", "😀", "\n", "= "]
    texts = {i: "".join(draw.choices(parts, k=draw.randint(0, 40))) for i in range(2000)}
    texts |= {3000: None, 3001: "", 3002: "deadbeefdeadbeef01 " * 20_000, 3003: "😀" * 1000 + " token: 0123456789ab"}
    docs = documents(spark, [*texts.items(), (0, texts[0])])
    rows = secret_scan.find_secrets(docs).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = texts[row.doc_id] or ""
        expected = sorted((m.start(), kind, m.end()) for kind, (pattern, group, least) in enumerate(PLAIN) for m in pattern.finditer(text) if len(m[group]) >= least)
        assert [tuple(s) for s in row.spans if s["kind"] < 3] == expected, repr(text[:200])
    assert secret_scan.find_secrets(documents(spark, [])).count() == 0


def test_every_rule_finds_its_kind_of_secret(spark):
    # Made-up credentials, one for each rule.
    samples = {
        "assign": "password = abcdefghijklm", "access": "AKIA" + "Q" * 16, "hex": "0f" * 10, "private_key": "-----BEGIN RSA PRIVATE KEY-----",
        "forge_token": "ghp_" + "a1B2" * 9, "chat_token": "xoxb-" + "12ab" * 5, "cloud_key": "AIza" + "x" * 35, "payment_key": "sk_live_" + "z9" * 12,
        "web_token": "eyJ" + "a" * 12 + ".eyJ" + "b" * 12 + ".c", "login_in_address": "see https://me:pass@example.org"}
    assert list(samples) == [rule.kind for rule in secret_scan.RULES]
    found = secret_scan.find_secrets(documents(spark, list(enumerate(samples.values()))))
    for row in found.collect():
        assert row.doc_id in [s["kind"] for s in row.spans]


def test_trigram_queries_are_met_by_every_match():
    lowered = lambda text: {text[i:i + 3].lower() for i in range(len(text) - 2)}
    cases = {r"ab(cd|ef)?gh+": ["abcdgh", "abefghh", "abgh"], r"x[0-9]+yz\.w": ["x1yz.w"], r"(abc){2}": ["abcabc"], r"(?i:Key)s?": ["KEYS", "key"], r"a.b": ["axb"]}
    for pattern, texts in cases.items():
        query = secret_scan.trigram_query(pattern)
        for text in texts:
            assert re.search(pattern, text) and all(any(option <= lowered(text) for option in clause) for clause in query), (pattern, text, query)
    assert secret_scan.trigram_query("[0-9a-f]{16,}") == []
