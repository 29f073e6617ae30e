"""Operators over single documents and groups of them, on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import pytest

from vesselflow.llm import contamination, host_quality, language_model, mixing, near_duplicates, repeats, secrets, token_counts

SCHEMA = "doc_id long, source string, text string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(seed: int, n: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: plain, copied, nearly copied, missing, empty, short and long ones."""
    base = words(1, 120)
    near = base.replace(base.split()[60], "changed", 1)
    passage = words(2, 80)
    plain = [(i, "ab"[i % 2], words(100 + i, 40 + i)) for i in range(20)]
    return plain + [
        (50, "a", base), (51, "b", base), (51, "b", base), (52, None, near.upper()), (60, None, None), (61, "a", ""), (62, "a", " \n\t"),
        (63, "b", "one two three"), (64, "b", "one  two three"), (70, "c", words(3, 50) + " " + passage), (71, "c", passage + " " + words(4, 50)),
        (72, "c", "é ü " * 300), (73, "a", words(5, 30_000)), (74, "c", "same line here\n" * 40),
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_brute_force(docs, rows, nothing):
    def shingles(text):
        found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(found[i : i + 5]) for i in range(max(len(found) - 4, 1))} if found else set()

    sets = [(doc_id, shingles(text)) for doc_id, _, text in rows]
    root = {doc_id: doc_id for doc_id, _ in sets}
    for (a, x), (b, y) in combinations(sets, 2):
        if x and y and 100 * len(x & y) >= 85 * len(x | y):
            low, high = sorted((root[a], root[b]))
            root = {k: low if v == high else v for k, v in root.items()}
    found = near_duplicates.near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found) == sorted(
        (d, len(s), root[d], root[d] == d) for d, s in sets)
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_crowded_buckets_and_split_groups_give_the_same_groups(spark, monkeypatch):
    base = words(9, 200).split()
    made = [(i, "a", " ".join([*base[: 3 * i], "other", *base[3 * i + 1 :]])) for i in range(40)] + [(99, "a", words(10, 200))]
    docs = spark.createDataFrame(made, SCHEMA)
    plain = sorted(near_duplicates.near_duplicates(docs).collect())
    monkeypatch.setattr(near_duplicates, "BUCKET_SETS", 4)
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 7)
    assert sorted(near_duplicates.near_duplicates(docs).collect()) == plain
    assert {r.component_id for r in plain} == {0, 99}


def test_repeated_passages_equal_brute_force(docs, rows, nothing):
    texts = [(doc_id, (text or "").encode()) for doc_id, _, text in rows]
    seen: dict[bytes, int] = {}
    for _, data in texts:
        for i in range(len(data) - 199):
            seen[data[i : i + 200]] = seen.get(data[i : i + 200], 0) + 1
    expected = []
    for doc_id, data in texts:
        gone = bytearray(len(data))
        for i in range(len(data) - 199):
            if seen[data[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected.append((doc_id, len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, repeats.without_repeats(docs).collect())) == sorted(expected)
    assert repeats.without_repeats(nothing).count() == 0


def test_quality_measures_and_host_verdicts(docs, rows, nothing):
    found = {r.doc_id: r for r in host_quality.document_verdicts(docs).collect()}
    for doc_id, _, text in rows:
        seq = WORD.findall(text or "")
        windows = [tuple(seq[i : i + 5]) for i in range(len(seq) - 4)]
        count = {w: 0 for w in windows}
        for w in windows:
            count[w] += 1
        repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(seq), sum(map(len, seq)), len(lines) - len(set(lines)), len(repeated)), doc_id
        assert r.base_failed == (len(seq) < 10 or 100 * len(repeated) > 20 * len(seq))
        assert not (r.base_failed and r.kept)
    assert host_quality.document_verdicts(nothing).count() == 0
    clashing = docs.selectExpr("*", "1 AS host", "2 AS n_words", "3 AS document", "4 AS kept")
    assert host_quality.good_documents(clashing).columns == clashing.columns


def test_poor_hosts_lose_documents_that_others_keep(spark):
    good, odd = words(1, 60), words(2, 60) + " #" * 12
    made = [(i, "poor", odd) for i in range(60)] + [(100 + i, f"good{i % 9}", good) for i in range(200)] + [(900, "good1", odd), (901, "poor", good)]
    kept = {r.doc_id for r in host_quality.good_documents(spark.createDataFrame(made, SCHEMA)).collect()}
    assert kept == {d for d, source, text in made if text == good or source != "poor"}


def test_clear_breaches_fail_anywhere_and_slight_ones_by_the_record_of_the_host(spark):
    # Made-up texts with too many symbols: slightly, and after every word.
    good, slight, clear = words(1, 60), words(2, 60) + " #" * 10, words(3, 60).replace(" ", " ### ")
    made = [(i, f"host{i % 10}", good) for i in range(1000)]
    made += [(2000 + i, "host0", slight) for i in range(30)] + [(3000, "host1", slight), (3001, "host1", clear), (3002, "host0", clear)]
    found = host_quality.document_verdicts(spark.createDataFrame(made, SCHEMA)).collect()
    assert not any(r.base_failed for r in found)
    assert {r.doc_id for r in found if r.kept} == {*range(1000), 3000}


def test_mix_meets_its_targets(docs, rows, nothing):
    found = mixing.mixed_sizes(docs).collect()
    assert len(found) == len(rows)
    assert all(0 <= r.taken <= 2 * r["size"] for r in found)
    by_target = {}
    for r in found:
        by_target.setdefault((r.source_size, r.target), []).append(r.taken)
    for (_, target), taken in by_target.items():
        assert abs(sum(taken) - target) <= 1
    total = sum(len(WORD.findall(text or "")) for _, _, text in rows)
    assert sum(r.taken for r in found) == pytest.approx(1.5 * total, abs=4)
    assert found == mixing.mixed_sizes(docs.repartition(5)).collect()
    assert mixing.mixed_sizes(nothing).count() == 0


def test_mix_targets_equal_brute_force(spark):
    # "a" is too small for its share, "d" has no words, and the missing source comes last.
    many = {"a": 40, "b": 900, "c": 700, "d": 0, "e": 300, None: 500}
    made = [(10 * i + k, source, words(i + k, n // 4)) for i, (source, n) in enumerate(many.items()) for k in range(4)]
    weights = dict(zip(many, (5, 2, 1, 5, 2, 1)))
    targets, rest, open_sources = {}, 1.5 * sum(many.values()), set(many)
    while open_sources:
        level = rest / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if level * weights[s] > 2 * many[s]}
        targets |= {s: 2 * many[s] if full else level * weights[s] for s in full or open_sources}
        rest -= sum(2 * many[s] for s in full)
        open_sources = open_sources - full if full else set()
    found = {r.doc_id: r for r in mixing.mixed_sizes(spark.createDataFrame(made, SCHEMA)).collect()}
    for doc_id, source, text in made:
        assert found[doc_id]["size"] == len(text.split()) and found[doc_id].source_size == many[source]
        assert found[doc_id].target == pytest.approx(targets[source])


def test_training_order_holds_whole_texts_and_keeps_columns(docs, rows):
    clashing = docs.selectExpr("*", "1 AS size", "2 AS target", "3 AS position", "4 AS words")
    order = mixing.training_order(clashing).collect()
    assert [r.position for r in order] == sorted(r.position for r in order)
    assert all(len(WORD.findall(r.text)) == r.copy_words for r in order)
    assert {(r.doc_id, r.text) for r in order} <= {(doc_id, text) for doc_id, _, text in rows}
    assert {"size", "target", "words"} <= set(order[0].asDict())


def test_reworded_benchmark_questions_are_found(spark, docs, nothing):
    # Made-up questions; the second document asks the first with other values.
    question = "If Anna buys 12 red apples for 30 cents each how much money does Anna spend at the old market in total"
    reworded = question.replace("Anna", "Boris").replace("12", "75").replace("30", "41")
    items = spark.createDataFrame([(1, question), (2, None), (3, ""), (4, "too short")], "item_id long, text string")
    made = [(1, "a", words(1, 30) + " " + question), (2, "a", reworded + " " + words(2, 30)), (3, "a", words(3, 300)), (4, "a", None), (4, "a", None)]
    texts = spark.createDataFrame(made, SCHEMA)
    found = {(r.doc_id, r.item_id): r.reworded for r in contamination.find_leaks(texts, items).collect()}
    assert found == {(1, 1): False, (2, 1): True}
    assert [r.doc_id for r in contamination.without_leaks(texts, items).orderBy("doc_id").collect()] == [3, 4, 4]
    assert contamination.find_leaks(nothing, items).count() == 0
    assert contamination.find_leaks(docs, items.limit(0)).count() == 0


def test_tables_of_numbers_are_no_leaks(spark):
    import time

    # Made-up exercises and documents; the last one repeats the sum.
    items = spark.createDataFrame([(1, "Compute 12 + 15 + 18 + 21 + 24 + 27")], "item_id long, text string")
    made = [(1, "a", "Quarterly table. Total 101 202 303 404 505 606 707"), (2, "a", " ".join(map(str, range(200_000)))), (3, "a", "Please compute 12 + 15 + 18 + 21 + 24 + 27 now")]
    began = time.monotonic()
    assert [r.doc_id for r in contamination.find_leaks(spark.createDataFrame(made, SCHEMA), items).collect()] == [3]
    assert time.monotonic() - began < 20


def test_benchmark_questions_are_found_beside_variants_of_them(spark):
    # Made-up questions of one template; each document asks one as it is and others with other values.
    def ask(seed):
        rng = random.Random(seed)
        name, other = rng.sample(["Anna", "Boris", "Clara", "David", "Emma", "Frank"], 2)
        a, b, c = rng.sample(range(10, 99), 3)
        return f"If {name} buys {a} red apples for {b} cents each and {other} eats {c} of them how much money does {name} spend at the old market"

    items = spark.createDataFrame([(i, ask(i)) for i in range(20)], "item_id long, text string")
    made = [(i, "a", f"{ask(100 + i)}. {words(i, 30)} {ask(i)}. {ask(200 + i)}") for i in range(20)]
    # The last one has a word put in, and one its parts apart.
    made += [(50, "a", ask(5).replace("old market", "very old market")), (51, "a", ask(6).replace(" how much", f" {words(7, 90)} how much"))]
    found = {(r.doc_id, r.item_id): r.reworded for r in contamination.find_leaks(spark.createDataFrame(made, SCHEMA), items).collect()}
    assert {(i, i): found.get((i, i)) for i in range(20)} == {(i, i): False for i in range(20)}
    assert found[50, 5] is False and found[51, 6] is False


def test_secrets_by_form_and_by_guesses(spark, nothing):
    # All credentials here are made up for the test.
    texts = ["password = hunter42x", "AKIA" + "Z9" * 9, "deadbeef" * 4, 'pwd: "kV9#tq!Lw2@x"', "pwd: changeme2024", "é token=abc", None, ""]
    docs = spark.createDataFrame([(i, "a", t) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in secrets.secret_spans(docs).collect()}
    assert [found[i].spans for i in (1, 2, 4, 5, 6, 7)] == ["access:0:22", "hex:0:32", "", "", "", ""]
    assert "assign:0:20" in found[0].spans.split(",") and found[3].spans.startswith("guess:6:")
    assert found[6].base_sha256 == hashlib.sha256(b"").hexdigest()
    hidden = [r.text for r in secrets.mask_secrets(docs).orderBy("doc_id").collect()]
    assert hidden[0] == hidden[1] == hidden[2] == "[secret]" and hidden[4:] == texts[4:]
    assert secrets.secret_spans(nothing).count() == 0


def test_letters_are_a_word_only_in_the_dictionary(spark):
    # Passwords made up for the test.
    docs = spark.createDataFrame([(0, "a", "pwd: qzxwvkjhgfplmnbt"), (1, "a", "pwd: changeme2024"), (2, "a", "pwd: harbourlights1999")], SCHEMA)
    found = lambda *words: [r.n_guess for r in secrets.secret_spans(docs, words).orderBy("doc_id").collect()]
    assert found() == [1, 0, 1] and found("lights", "harbour") == [1, 0, 0]
    assert secrets.dictionary_of('{"model": {"vocab": {"sea</w>": 5, "se": 1, "a1</w>": 2, "ship</w>": 3}}}') == ["ship", "sea"]


def test_guess_cost_prefers_the_cheapest_parts():
    assert secrets.guess_cost("password1234") < secrets.guess_cost("pqsxwkrd8361")
    assert secrets.guess_cost("aaaaaaaaaaaa") < 4
    assert secrets.guess_cost("") == 0


def test_token_counts_equal_the_tokenizer(spark, docs, rows, nothing):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    from tokenizers import Tokenizer

    with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    tokenizer = Tokenizer.from_str(definition)
    odd = [(200, "a", "It's <|endoftext|> 12,345 naïve İstanbul ﬁne 中文 words­ x"), (201, "a", "don't--stop'll 've")]
    docs = docs.union(spark.createDataFrame(odd, SCHEMA))
    found = sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, definition).collect())
    expected = [(d, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for d, _, t in rows + odd]
    assert found == sorted(expected)
    assert token_counts.count_tokens(nothing, definition).count() == 0


def test_scores_of_single_words_equal_brute_force(docs, rows):
    texts = [(doc_id, WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]) for doc_id, _, text in rows]
    held = lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    count = Counter(token for doc_id, tokens in texts if not held(doc_id) for token in tokens)
    total, distinct = sum(count.values()), len(count)
    expected = sorted((
        doc_id, held(doc_id), len(tokens), sum(t in count for t in tokens), total,
        sum(math.log10((count[t] + 1) / (total + distinct + 1)) for t in tokens)) for doc_id, tokens in texts)
    found = sorted((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in language_model.score_texts(docs).collect())
    assert [f[:5] for f in found] == [e[:5] for e in expected]
    assert [f[5] for f in found] == pytest.approx([e[5] for e in expected], rel=1e-9)


def test_language_model_beats_single_words_on_held_out_texts(spark, nothing):
    rng = random.Random(4)
    follows = {i: rng.sample(range(60), 2) for i in range(60)}

    def chain(n):
        at, out = rng.randrange(60), []
        for _ in range(n):
            out.append(f"w{at}")
            at = rng.choice(follows[at])
        return " ".join(out)

    made = [(i, "a", chain(50)) for i in range(600)] + [(1000, "a", None), (1001, "a", ""), (1002, "a", "never seen")]
    found = language_model.score_texts(spark.createDataFrame(made, SCHEMA)).collect()
    held = [r for r in found if r.held_out and r.doc_id < 1000]
    assert len(found) == len(made) and len(held) > 40
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)
    assert {r.n_tokens for r in found if r.doc_id in (1000, 1001)} == {1}
    assert all(r.score < 0 for r in found)
    assert language_model.score_texts(nothing).count() == 0


def test_language_model_learns_what_follows_rarer_words(spark):
    # Made-up texts of 1500 equally frequent words; each word's group decides the next one's.
    rng = random.Random(5)
    made = [(i, "a", " ".join(f"w{20 * rng.randrange(75) + (i + k) % 20}" for k in range(200))) for i in range(1500)]
    held = [r for r in language_model.score_texts(spark.createDataFrame(made, SCHEMA)).collect() if r.held_out]
    assert sum(r.score for r in held) > 0.75 * sum(r.base_score for r in held)


@pytest.mark.parametrize("together", [2, 12])
def test_crowded_surroundings_give_the_same_repeats(spark, monkeypatch, together):
    # Made-up texts: one line that all share, some with more in common before or behind it.
    monkeypatch.setattr(repeats, "TOGETHER", together)
    line, before, behind = "=" + words(500, 16), words(501, 14), words(502, 14)
    made = [words(600 + i, 40) + (before[-90:] if i % 3 == 0 else "") + line + (behind[: 60 + i] if i % 2 else "") + words(700 + i, 40) for i in range(40)]
    found = {r.doc_id: (r.n_removed, r.n_spans) for r in repeats.without_repeats(spark.createDataFrame([(i, "a", t) for i, t in enumerate(made)], SCHEMA)).collect()}
    seen = Counter(t.encode()[k : k + 200] for t in made for k in range(len(t.encode()) - 199))
    for i, text in enumerate(made):
        data = text.encode()
        covered = {j for k in range(len(data) - 199) if seen[data[k : k + 200]] > 1 for j in range(k, k + 200)}
        assert found[i] == (len(covered), sum(j - 1 not in covered for j in covered))
    assert any(n for n, _ in found.values())
