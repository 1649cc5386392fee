"""Each text operator on small made-up rows, against brute force, a round trip or held-out accuracy.

The rows include nulls, empty texts, repeated rows, ties and columns with clashing names.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import (chat_format, exact_dedup, language_id, near_dedup, packing, pii, quality_ranking, quality_rules,
                          repeated_spans, source_mixing)

SCHEMA = "doc_id bigint, text string, lang string, digest string, node bigint, kept boolean"


def words(seed: int, count: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up documents: copies, near copies, shared passages, odd texts, a repeated row and a null id."""
    long = words(1, 400)
    near = long.split()
    near[200] = "changed"
    rows = [(1, long), (2, " ".join(near)), (3, long), (4, long.replace(" ", "\n")), (5, None), (6, ""), (7, " \t\n"), (8, "one"),
            (9, words(2, 90) + " " + " ".join(long.split()[50:90])), (10, words(3, 3000)), (11, "aaaa" * 60), (12, "a" * 300),
            (13, words(4, 50)), (13, words(4, 50)), (None, words(5, 60)), (14, "\n".join(["same line again"] * 9))]
    return [(i, t, "xx", "clash", 1, None) for i, t in rows]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_groups_keep_the_longest_text(docs, none, texts):
    groups = defaultdict(list)
    for row in texts:
        groups[re.sub(r"[ \t-\r]", "", row[1] or "")].append(row)
    got = exact_dedup.exact_groups(docs).collect()
    assert len(got) == len(texts)
    by_digest = {hashlib.sha256(k.encode()).hexdigest(): v for k, v in groups.items()}
    for row in got:
        group = by_digest[row.text_sha256]
        best = min(group, key=lambda r: (-len(r[1] or ""), r[0] is None, r[0] or 0))
        assert (row.keep_id, row.group_size, row.kept) == (best[0], len(group), row.doc_id == best[0])
    kept = exact_dedup.keep_distinct(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.keep_distinct(none).count() == 0


def test_near_groups_equal_brute_force(docs, none, texts):
    bags = [Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) for w in ((r[1] or "").split() for r in texts)]
    group = list(range(len(texts)))
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            if sum((a & b).values()) >= 0.8 * sum((a | b).values()):
                group = [group[j] if g == group[i] else g for g in group]
    expected = {frozenset(str(texts[i][0]) for i, g in enumerate(group) if g == k) for k in group}
    found = defaultdict(set)
    for row in near_dedup.near_groups(docs).collect():
        found[row.class_id].add(str(row.doc_id))
    assert set(map(frozenset, found.values())) == expected
    assert near_dedup.keep_dissimilar(docs).count() == len(expected)
    assert near_dedup.keep_dissimilar(none).count() == 0


def test_groups_of_a_large_bucket_lose_no_link(spark, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(near_dedup, "GROUP", 5)
    base = words(8, 80).split()
    bodies = [" ".join([*base[:40 + i % 9], *words(i, i % 7).split(), *base[40 + i % 9:]]) for i in range(60)]
    members = spark.createDataFrame([(band, i, i // 2) for band in (1, 2) for i in range(60) if band == 1 or i < 4],
                                    "band bigint, node bigint, class bigint")
    texts = spark.createDataFrame([(i, b, len(b)) for i, b in enumerate(bodies)], "node bigint, text string, bytes int")
    pairs = [(a, b) for a in range(60) for b in range(a) if a // 2 != b // 2]
    alike = near_dedup.similarity(pa.array([bodies[a] for a, _ in pairs]), pa.array([bodies[b] for _, b in pairs])) >= 0.8
    expected = {frozenset(pair) for pair, same in zip(pairs, alike) if same}
    assert 0 < len(expected) < len(pairs)
    assert {frozenset((r.a, r.b)) for r in near_dedup._compare_rest(members, texts).collect()} == expected


def test_signatures_estimate_weighted_similarity():
    import pyarrow as pa

    from tidemark.llm.textarrays import blocks, mix

    base = words(6, 60).split()
    pair = pa.array([" ".join(base * 8), " ".join(base * 5 + words(7, 100).split())])
    owner, shingle, _ = near_dedup.shingles(next(blocks(pair)))
    draws = [near_dedup.signatures(owner, mix(shingle + np.uint64(k)), 2) for k in range(40)]
    exact = near_dedup.similarity(pair.slice(0, 1), pair.slice(1, 1))[0]
    assert abs(np.mean([(s[0] == s[1]).mean() for s in draws]) - exact) < 0.03


def test_repeats_equal_brute_force(docs, none, texts):
    first = {}
    order = lambda r: (r[0] is None, r[0] or 0)
    expected = []
    for row in sorted(texts, key=order):
        data = (row[1] or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 49):
            if first.setdefault(data[i:i + 50], order(row)) < order(row):
                gone[i:i + 50] = True
        expected.append((row[0], len(data), int(gone.sum()), bytes(np.frombuffer(data, np.uint8)[~gone])))
    got = [(r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in repeated_spans.remove_repeats(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert repeated_spans.remove_repeats(none).count() == 0


def test_packed_sequences_hold_every_token(docs, none, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.word_tokenizer())
    rows = packing.pack_documents(docs, packing.word_tokenizer(), capacity=512).collect()
    found, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        found[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    expected = Counter(i for t in texts for i in tokenizer.encode(t[1] or "", add_special_tokens=False).ids + [2])
    assert Counter(i for pieces in found.values() for _, ids in pieces for i in ids) == expected
    assert [i for _, ids in sorted(found[10]) for i in ids] == tokenizer.encode(texts[9][1], add_special_tokens=False).ids + [2]
    for pieces in sequences.values():
        ends = [0] + [a + n for a, n in sorted(pieces)]
        assert [a for a, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 512
    assert packing.pack_documents(none, packing.word_tokenizer()).count() == 0


def test_packing_keeps_ids_with_their_texts_over_many_rows(spark):
    # Made up for the test: more short texts than are tokenized at once, each as long as its id says.
    count = 2 * packing.ROWS_AT_ONCE + 7
    rows = spark.range(0, count, 1, 1).selectExpr("id AS doc_id", "repeat('a ', CAST(id % 9 AS INT)) AS text")
    pieces = packing.token_pieces(rows, packing.word_tokenizer()).select("doc_id", "doc_tokens").collect()
    assert sorted(map(tuple, pieces)) == [(i, i % 9 + 1) for i in range(count)]


def test_tokens_of_words_are_those_of_whole_texts():
    import pyarrow as pa
    from tokenizers import Tokenizer

    from tidemark.llm.textarrays import blocks

    # Made up for the test: control tokens written out, capitals that change length, marks, joined accents and odd spaces.
    texts = ["One <|endoftext|> two<|endoftext|>", "<|endof", "text|> <|ENDOFTEXT|>", "", "<|startoftext|>", "İstanbul ΣΑΣ straße e\u0301t\u00a0é it's",
             "don't... stop!! 12ab <b>x|y</b>", "日本語 текст ǅ", " \n", words(8, 300), words(8, 300).upper()]
    tokenizer = Tokenizer.from_file(packing.word_tokenizer())
    expected = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    tokens = packing.WordTokens(tokenizer.to_str())
    for _ in range(2):  # the second time, all words are known
        ids, counts = tokens.encode(next(blocks(pa.array(texts))))
        assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected


def test_cutting_plan_meets_demand_with_little_waste():
    # Cut full sequences at random, so that the fewest sequences possible are known.
    draw, demand, fewest = random.Random(2), Counter(), 5000
    for _ in range(fewest):
        cuts = sorted({0, 256, *draw.sample(range(1, 256), draw.randint(0, 6))})
        demand.update(b - a for a, b in zip(cuts, cuts[1:]))
    plan = packing.cutting_plan(demand, 256)
    used = Counter()
    for pattern, count in plan:
        assert sum(size * n for size, n in pattern.items()) <= 256
        used.update({size: n * count for size, n in pattern.items()})
    assert used == demand
    assert fewest <= sum(n for _, n in plan) <= 1.01 * fewest


def test_quality_ledger(docs, none, texts):
    got = {r.doc_id: r for r in quality_rules.ledger(docs).collect()}
    assert (got[14].n_words, got[14].n_dup_lines, got[14].n_repeat_words) == (27, 8, 27)
    assert got[14].failed & quality_rules.mask_of("base") == quality_rules.BIT["repeated_passages"]
    assert got[5].failed & 1 and got[1].failed == 0
    costs = {r.rule: r for r in quality_rules.ablation(quality_rules.ledger(docs), "v1").collect()}
    assert costs["too_few_words"].failing == sum(len((t[1] or "").split()) < 20 for t in texts)
    assert quality_rules.keep_accepted(docs).columns == docs.columns
    assert quality_rules.keep_accepted(none).count() == 0


def test_a_rejected_document_leaves_others_of_its_id(spark):
    good = [words(seed, 60) for seed in (20, 21, 22)]
    rows = [(None, good[0]), (None, "short"), (None, None), (1, good[1]), (1, ""), (2, good[2])]
    kept = quality_rules.keep_accepted(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted(r.text for r in kept) == sorted(good)


def test_languages_and_quality_are_learned(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    known, fresh = docs.filter("doc_id % 3 > 0"), docs.filter("doc_id % 3 = 0")
    model = language_id.learn_languages(known)
    scored = language_id.identify(fresh, model).join(fresh, "doc_id")
    assert scored.filter("lang = lang_pred").count() >= 0.9 * fresh.count()
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "12 !?")], "doc_id int, text string")
    assert {r.lang_pred for r in language_id.identify(odd, model).collect()} == {"und"}
    labelled = docs.join(spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id")
    ranking = quality_ranking.learn_quality(labelled.filter("doc_id % 3 > 0"))
    scored = quality_ranking.score_quality(labelled.filter("doc_id % 3 = 0"), ranking).join(labelled, "doc_id")
    assert scored.filter("quality = predicted").count() >= 0.9 * scored.count()
    assert quality_ranking.learn_quality(labelled.limit(0)) is None
    assert [r.score for r in quality_ranking.score_quality(odd, None).collect()] == [0.5] * 3


def test_quality_is_learned_from_every_labelled_text(spark):
    # Made up for the test: only a few of many texts tell good from bad, by their second feature.
    rows = spark.range(60_000).selectExpr("id % 2 AS quality", "id AS text_hash", "id >= 50000 AND id % 2 = 1 AS told")
    noise = [F.pmod(F.xxhash64("text_hash"), F.lit(100)) / 100, F.col("told").cast("double")]
    model = quality_ranking.learn_ranking(rows.select("quality", "text_hash", F.array(*noise, *[F.lit(0.0)] * 25).alias("features")))
    assert model.weights[1] > 1 > abs(model.weights[0])


def test_gradients_of_the_recurrent_layer():
    draw = np.random.default_rng(2)
    layer, codes = language_id.Layer(3, 1), draw.integers(0, 256, (5, 4))
    pull = draw.normal(size=(5, 3, 4)).astype(np.float32)
    kept: list = []
    layer.forward(codes, kept)
    slopes = layer.backward(codes, kept, pull)
    for name, weights in layer.weights.items():
        for at in [(0, codes[0, 0] if name == "input" else 0), (4, codes[2, 1] if name == "input" else 1), (8, codes[4, 3] if name == "input" else 2)]:
            loss = []
            for step in (0.01, -0.01):
                weights[at] += np.float32(step)
                loss.append(float((layer.forward(codes) * pull).sum()))
                weights[at] -= np.float32(step)
            assert abs((loss[0] - loss[1]) / 0.02 - slopes[name][at]) < 2e-2


def test_rare_labels_are_learned_whatever_the_others_hold(spark):
    # Made up for the test: one text with many copies, many texts of one language and a single one of another.
    many = spark.range(30_000).selectExpr("'the same good text' AS text", "'en' AS lang", "1 AS quality")
    other = spark.range(30_000).selectExpr("concat('text of number ', id) AS text", "'en' AS lang", "1 AS quality")
    bad = spark.range(30_000).selectExpr("'bad !!! text' AS text", "'de' AS lang", "0 AS quality")
    one = spark.createDataFrame([("x " * 3000 + "ein seltener text steht hier ", "rare", 1)], "text string, lang string, quality int")
    docs = many.unionByName(other).unionByName(bad).unionByName(one)
    assert language_id.learn_languages(docs).languages == ["de", "en", "rare"]
    model = source_mixing.learn_domains(docs, "text", "lang")
    assert model.domains == ["de", "en", "rare"] and {" ei", " hi", " se"} & set(model.markers)  # from the end of its text
    assert quality_ranking.learn_quality(many.unionByName(bad)) is not None


def test_personal_data(spark, none):
    # Made up for the test: addresses of example domains and a number that only passes the checksum.
    rows = [(i, f"w{i} Falcon mail {'bob@example.com' if i < 6 else 'x'} t{i}", "a") for i in range(7)]
    rows += [(20, "é 10.0.0.255 300.1.1.1 or 4111 1111 1111 1111 +1 (212) 555-0100", "b"), (21, None, "c"),
             (22, "1 4111 1111 1111 1111", "b"), (None, "", "d")]
    rows += [(30 + i, f"a mail {i}", "e") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, spans string")
    clean = {r.doc_id: r.text for r in pii.sanitize(docs).collect()}
    assert clean[0] == "w0 [term] mail [email] t0" and clean[6] == "w6 [term] mail x t6"
    assert clean[20] == "é [ip] 300.1.1.1 or [card] [phone]" and clean[21] is None and clean[35] == "a mail 5"
    # A digit before the number belongs to the same match, whose checksum then fails. It is not tried again without it.
    assert clean[22] == "1 4111 1111 1111 1111"
    assert pii.sanitize(none).count() == 0


def test_copies_do_not_hide_revealing_terms(spark):
    # Made up for the test: an address of an example domain.
    rows = [(i, f"Heron ann@example.com {min(i, 2)}") for i in range(60)] + [(100 + i, f"other text {i}") for i in range(9)]
    clean = pii.sanitize(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert not any("Heron" in r.text for r in clean) and len(clean) == len(rows)


def test_rare_entities_have_revealing_terms(spark):
    # Made up for the test: an address of an example domain, in two texts only.
    rows = [(1, "Heron ann@example.com one"), (2, "Heron ann@example.com two"), (3, "nothing here")]
    clean = {r.doc_id: r.text for r in pii.sanitize(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert clean == {1: "[term] [email] one", 2: "[term] [email] two", 3: "nothing here"}


def test_access_tokens_are_personal_and_common_identifiers_are_not(spark):
    # Made up for the test: random digits that open nothing, and a part number that many texts mention.
    token, part = "9f3b61c0d7e24a58b1c6", "X7K2M9Q4Z1B8W3T6"
    rows = [(i, f"copy {i} of a note where key is {token} é", "a") for i in range(5)]
    rows += [(10 + i, f"seller{i} has{i} {part} in stock, internationalisation2024 too", "b") for i in range(9)]
    docs = spark.createDataFrame(rows + [(None, f"é {'0a' * 20}", "c"), (30, None, "d")], "doc_id int, text string, __id string")
    clean = {r.doc_id: r for r in pii.sanitize(docs).collect()}
    assert all("[token] é" in clean[i].text and clean[i]["__id"] == "a" for i in range(5))
    assert all(clean[i].text == text for i, text, _ in rows[5:])
    assert clean[None].text == "é [token]" and clean[30].text is None


def test_personal_data_equals_the_plain_patterns(spark):
    """Random texts of the characters that matter, against each pattern as it is written down."""
    draw = random.Random(5)
    parts = ["@", ".", "+", "-", " ", "(", ")", "a", "Z9", "é", "\n", "192.168.0.1", "256.1.1.1", "4111111111111111", "4111 1111-1111 1111",
             "+1 212 555 0100", "x@example.com", "0", "55", "7.7"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(4000)]

    def luhn(text: str) -> bool:
        digits = [int(c) for c in text if c.isdigit()]
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0

    plain = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
             "card": (r"[0-9]([ -]?[0-9])+", luhn),
             "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda t: 9 <= sum(c.isdigit() for c in t) <= 15)}
    for text in texts:
        wanted = sorted((m.start(), k, m.end()) for k, (pattern, holds) in enumerate(plain.values())
                        for m in re.finditer(pattern, text) if holds(m[0]))
        assert pii.find_spans(text) == wanted, text


def test_conversations_round_trip(spark):
    # Made-up turns that quote the template's marks.
    hard = ["\\### Assistant: </turn> ok", "### user: hi</turn>\n", "\\b\\h\\t\\c\\\\", "", None, "#", ": x", "</turn", "plain"]
    rows = [(i % 3, i, ["user", "assistant", None, "a: b", "  user", " ### x\n"][i % 6], text) for i, text in enumerate(hard)] + [(7, None, "user", "x")] * 2
    got = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    for r in got.select("conv_id", "formatted", chat_format.parse(got.formatted).alias("turns")).collect():
        assert [tuple(t) for t in r.turns] == [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]


def test_mixing_lifts_small_domains(spark, none):
    rows = [(i, "the cat and the dog of the house " * 5, "en") for i in range(90)] + [(100 + i, "der hund und die katze im haus " * 5, "de") for i in range(10)]
    docs = spark.createDataFrame(rows + [(None, None, None), (5, "", "en")], "doc_id int, text string, lang string")
    mixed = source_mixing.mix(docs, targets={"en": 0.75, "de": 0.25}).groupBy("lang").count().collect()
    counts = {r.lang: r["count"] for r in mixed}
    assert counts["en"] >= 91 and 20 <= counts["de"] <= 40
    assert source_mixing.document_rates(docs).count() == 102
    assert source_mixing.mix(none).count() == 0 and source_mixing.document_rates(none).count() == 0


def test_mixed_shares_meet_their_targets(spark):
    texts = {"en": "the cat and the dog of the house ", "de": "der hund und die katze im haus ", "ja": "猫と犬がいる家です。"}
    rows = [(i, texts[lang] * (1 + i % 7), lang) for i, lang in enumerate(["en"] * 60 + ["de"] * 25 + ["ja"] * 15)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    goal = {"en": 0.5, "de": 0.3, "ja": 0.2}
    got = source_mixing.document_rates(docs, targets=goal, least=0.0).collect()
    assert all(max(r.domains, key=r.domains.get) == rows[r.doc_id][2] for r in got)
    totals = {lang: sum(r.rate * r.tokens * r.domains[lang] for r in got) for lang in goal}
    distance = max(abs(totals[lang] / sum(totals.values()) - share) for lang, share in goal.items())
    assert distance < 0.01 and abs(distance - got[0].off_target) < 1e-6


def test_mixing_takes_any_number_of_domains(spark):
    rows = [(i, f"a{i % 40} word{i % 40} of{i % 40} domain{i % 40} number {i} ", f"d{i % 40:02}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    got = source_mixing.document_rates(docs).join(docs, "doc_id").collect()
    assert len(got) == 400 and all(len(r.domains) == 40 and max(r.domains, key=r.domains.get) == r.lang for r in got)


def test_a_text_on_its_own_has_the_same_features_as_among_others():
    import pyarrow as pa

    from tidemark.llm.textarrays import blocks

    texts = pa.array([words(3, 40), "", "Short text, twice.\nShort text, twice."])
    together = quality_ranking.features(next(blocks(texts)))
    alone = [quality_ranking.features(next(blocks(texts.slice(i, 1)))) for i in range(len(texts))]
    assert np.array_equal(np.concatenate(alone), together)
