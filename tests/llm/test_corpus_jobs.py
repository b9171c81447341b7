"""The corpus operators against brute force, on small tables built here.

All texts are made up for the tests, credentials included.
"""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from margelle.llm import attribution, divergence, id_files, language_model, leakage, near_copies, packing, passages, secrets, toxicity
from margelle.llm.encoding import TextEncoder, text_encoder, tokenizer_file
from margelle.session import new_run_dir

COLUMNS = "doc_id long, text string, lang string, score string, component_id string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _text(rng, n):
    return " ".join(rng.choice("the of and river stone light house wind água über".split()) + str(rng.randrange(300)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base, passage = _text(rng, 120), _text(rng, 60)
    edited = base.split()
    edited[7] = "edited"
    found = {n: _text(rng, rng.randrange(60, 200)) for n in range(1, 30)}
    found |= {30: base, 31: base, 32: " ".join(edited), 33: base.upper().replace("Á", "á").replace("Ü", "ü")}
    found |= {40: f"{found[1]} {passage} end", 41: f"start\n{passage}\tmore", 42: passage}
    found[43] = f"{passage[:40]} <|endoftext|>x<|endoftext|>"
    return found | {50: None, 51: "", 52: " \n\t ", 53: "one", 54: "one two", 55: "a\x0bb\x0cc  d   e \n", 56: "x" * 50_000}


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns bear names that the operators use themselves.
    return spark.createDataFrame([(k, t, "en", "x", "y") for k, t in texts.items()], COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


TOKENIZER = Tokenizer.from_file(tokenizer_file())


def _ids(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def test_word_memo_encodes_like_the_tokenizer():
    rng, encoder = random.Random(3), text_encoder(tokenizer_file())
    parts = [" ", "  ", "\n", "\t", "a", "The", "é", "ß", "'s", "'", ".", "!?", "12", " ", "世界", "😀", "<|endoftext|>", "\r\n"]
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == _ids(text), repr(text)


def test_words_on_both_sides_of_a_line_break_are_kept_apart():
    encoder = TextEncoder(tokenizer_file())
    for text in ["An end.\nThe start", "An end.\n\n\nthe start,\n", "An \nend\t\nThe.\r\nStart\n \x1cx", "An end.\n\n<|endoftext|>"]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == _ids(text), repr(text)
    assert "end.\nThe" not in encoder and {"end.", "end"} <= set(encoder)
    assert {"The", "the"} <= set(encoder.line_starts)


def test_passages_match_brute_force(docs, texts):
    words = {k: WORD.findall(t or "") for k, t in texts.items()}
    first = {}
    for k, w in sorted(words.items()):
        for at in range(len(w) - 49):
            first.setdefault(tuple(w[at : at + 50]), k)
    got = _by_id(passages.remove_repeated_passages(docs))
    for k, w in words.items():
        gone = {q for at in range(len(w) - 49) if first[tuple(w[at : at + 50])] < k for q in range(at, at + 50)}
        assert (got[k]["n_words"], got[k]["n_removed"]) == (len(w), len(gone)), k
    assert got[31]["n_removed"] == 120 and got[41]["n_removed"] == 60


def test_near_copies_match_brute_force(docs, texts):
    sets = {}
    for k, t in texts.items():
        w = (t or "").encode().lower().split()
        sets[k] = {tuple(w[i : i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set())
    lowest = {k: k for k in sets}
    for _ in range(5):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    got = _by_id(near_copies.find_near_copies(docs, shingle_words=3, percent=85))
    assert {k: r["component_id"] for k, r in got.items()} == lowest
    assert lowest[32] == lowest[33] == 30 and all(r["n_shingles"] == len(sets[k]) for k, r in got.items())


@pytest.mark.parametrize("block, n, least", [(2000, 150, 5), (100, 12, 1)])
def test_copies_edited_apart_match_brute_force(spark, monkeypatch, block, n, least):
    """Small blocks and one pivot leave most links to the block comparison; the smallest hold less than a document."""
    monkeypatch.setattr(near_copies, "BLOCK", block)
    monkeypatch.setattr(near_copies, "PIVOTS", 1)
    rng = random.Random(3)
    copies = [[f"w{rng.randrange(900)}" for _ in range(150)]]
    for k in range(1, n):
        words = list(rng.choice(copies) if k % 3 == 0 else copies[0])
        for _ in range(rng.randint(1, 5)):
            words[rng.randrange(150)] = f"edit{rng.randrange(10**6)}"
        copies.append(words)
    sets = [{tuple(w[i : i + 3]) for i in range(len(w) - 2)} for w in copies]
    component = list(range(n))
    for a in range(n):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    docs = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(copies)], "doc_id long, text string")
    got = _by_id(near_copies.find_near_copies(docs, shingle_words=3, percent=85))
    assert [got[k].component_id for k in range(n)] == component
    assert len(set(component)) > least


def test_leaks_are_found_when_edited(spark, docs, texts):
    item = texts[3].split()[10:40]
    item[12] = "changed"
    items = spark.createDataFrame([(1, " ".join(item)), (2, "nothing like this anywhere at all here"), (3, None), (4, "")], "item_id long, text string")
    rows = leakage.find_leaks(docs, items).collect()
    assert [(r["doc_id"], r["item_id"], r["first_word"], r["end_word"]) for r in rows] == [(3, 1, 10, 40)]


def test_edited_short_items_and_recurring_seeds(spark):
    """A five-word item with another middle word, and a text in which an item's words recur everywhere."""
    long = "a b c " * 30_000 + "one two three four five six seven eight nine ten " + "a b c " * 100
    docs = spark.createDataFrame([(1, "so: red green WHITE blue black, he said"), (2, long)], "doc_id long, text string")
    items = [(1, "red green yellow blue black,"), (2, "a b c one two three four five six seven eight nine ten a b c")]
    found = leakage.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word, r.end_word) for r in found) == [(1, 1, 1, 6), (2, 2, 89_997, 90_013)]


def test_alignment_allows_gaps():
    score, start, end = leakage.align(np.array([1, 2, 3, 4, 5]), np.array([9, 1, 2, 7, 3, 4, 5, 9]))
    assert (score, start, end) == (4, 1, 7)


def test_packing_holds_every_id_once(docs, texts):
    pieces, sequences = {}, {}
    for r in packing.pack_documents(docs, tokenizer_file(), end_id=0).collect():
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append(r)
    assert set(pieces) == set(texts)
    for k, rows in pieces.items():
        ids, at = np.array([*_ids(texts[k]), 0], "<u4"), 0
        for r in sorted(rows, key=lambda r: r["start"]):
            assert r["start"] == at and r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]])
            at += r["length"]
        assert at == len(ids) == rows[0]["doc_tokens"]
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 1024


def test_id_files_round_trip(spark, docs, texts):
    path = new_run_dir(spark, "ids")
    id_files.write_id_files(docs, path, tokenizer_file(), end_id=2)
    at = 0
    for k, r in sorted(_by_id(id_files.read_id_index(spark, path)).items()):
        ids = np.array([*_ids(texts[k]), 2], "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(ids))
        at += len(ids)


@pytest.mark.parametrize("rule", attribution.RULES)
def test_section_counts_add_up(docs, texts, rule):
    rows = attribution.count_section_tokens(docs, tokenizer_file(), fields=("lang", "text"), separator=" ", rule=rule)
    sums = rows.groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).collect()
    assert {r["doc_id"]: round(r["n"], 6) for r in sums} == {k: len(_ids("en " + (t or ""))) for k, t in texts.items()}


def test_crossing_tokens_follow_the_rule():
    tokens, sections = np.array([2, 6, 8]), np.array([3, 8])
    assert [attribution.allocate(tokens, sections, r).tolist() for r in attribution.RULES] == [[2, 1], [1, 2], [1.25, 1.75]]


def test_quality_counts_match_brute_force(docs, texts):
    got = _by_id(divergence.judge_quality(docs))
    for k, t in texts.items():
        w = WORD.findall(t or "")
        triples = Counter(zip(w, w[1:], w[2:]))
        repeated = {q for i in range(len(w) - 2) if triples[w[i], w[i + 1], w[i + 2]] > 1 for q in range(i, i + 3)}
        assert (got[k]["n_words"], got[k]["word_chars"], got[k]["n_repeat_words"]) == (len(w), sum(map(len, w)), len(repeated))


def test_secrets(spark):
    key = "AKIA" + "Q1W2" * 4  # made up
    text = f'é password = "hunter22" {key} token: abc {"0f" * 12} credential zX9+kLq27/Vb4TnR8sWy1'
    rows = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    got = _by_id(secrets.scan_secrets(rows))
    assert (got[1]["n_assign"], got[1]["n_access"], got[1]["n_hex"]) == (1, 1, 1) and "novel:" in got[1]["spans"]
    assert got[2]["spans"] == ""
    clean = _by_id(secrets.redact_secrets(rows, "*"))
    assert clean[1]["text"] == 'é *" * token: abc * credential *' and clean[2]["text"] is None


@pytest.mark.parametrize(
    "before", ["signing_key_for_webhooks = ", "signing_key_for_webhooks=", "session: see application/configuration then ", "credential-"]
)
def test_secrets_behind_longer_names(before):
    value = "zX9+kLq27/Vb4TnR8sWy1"  # made up
    text = f"The stone house by the river. {before}{value} and the light wind."
    clean = secrets.redacted(text, secrets.all_spans(text, secrets.NoveltyScorer())[1], "*")
    assert clean.startswith(text[: text.index(value) - 1]) and clean.endswith("* and the light wind.")


def test_secrets_among_other_keys_and_without_digits():
    rng, scorer = random.Random(4), secrets.NoveltyScorer()
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    for alphabet in (letters, letters + "0123456789", letters + "0123456789+/"):
        values = ["".join(rng.choices(alphabet, k=40)) for _ in range(60)]  # made up
        dump = "\n".join(f"credential {v}" for v in values)
        assert len(secrets.all_spans(dump, scorer)[1]) == len(values)
    names = "internationalization_settings getUserAuthenticationProvider webhook_notification_handler ================".split()
    for name in names:
        for around in ("The stone house by the river. " * 9, dump[:1200]):
            assert not scorer.is_random(around, name), name


@pytest.mark.parametrize(
    "line",
    [
        'SECRET_KEY = "{}"', "API_KEY_PROD={}", "client_secret_value: {}", "token => {}", "password {}",
    ],
)
@pytest.mark.parametrize("value", ["zX9+kLq27/Vb4TnR8sWy1", "aB3xY9kQ7mN2zz"])  # made up
def test_secrets_in_usual_settings(line, value):
    text = f"The stone house by the river.\n{line.format(value)}\nAnd the light wind."
    assert value not in secrets.redacted(text, secrets.all_spans(text, secrets.NoveltyScorer())[1], "*")


def _edits_to_prefix(term, word, whole):
    """Plain edit distance from a term to a word, or to its nearest beginning."""
    row = list(range(len(term) + 1))
    best = row[-1]
    for at, letter in enumerate(word, 1):
        new = [at]
        for k, own in enumerate(term, 1):
            new.append(min(row[k] + 1, new[-1] + 1, row[k - 1] + (own != letter)))
        row = new
        best = row[-1] if whole else min(best, row[-1])
    return best


def test_automaton_equals_edit_distance():
    rng = random.Random(8)
    word = lambda low, high: "".join(rng.choices("abcd", k=rng.randint(low, high)))
    terms = sorted({word(2, 3) + "$" for _ in range(3)} | {word(4, 12) + rng.choice(["", "$"]) for _ in range(12)} | {"stupid", "grumblefoot"})
    automaton = toxicity.TermAutomaton(terms)
    words = [word(1, 13) for _ in range(3000)] + ["supid", "ztupid", "gumblefoot", "stupidly", "tupid", "stone"]
    for w in words:
        found = [3]
        for term in terms:
            n = len(term.rstrip("$"))
            edits = _edits_to_prefix(term.rstrip("$"), w, term.endswith("$"))
            found += [edits] if edits <= (n >= toxicity.ONE_EDIT) + (n >= toxicity.TWO_EDITS) else []
        assert automaton[w] == (min(found) if min(found) < 3 else None), w
    assert [automaton[w] for w in ("supid", "ztupid", "gumblefoot")] == [1, 1, 1]


def test_language_model(docs, texts):
    words = {k: [*(t or "").encode().lower().split(), b""] for k, t in texts.items()}
    training = Counter(w for k, ws in words.items() if zlib.crc32(str(k).encode()) % 7 != 2 for w in ws)
    total = sum(training.values())
    for k, r in _by_id(language_model.score_texts(docs)).items():
        base = sum(np.log10((training[w] + 1) / (total + len(training) + 1)) for w in words[k])
        assert r["n_tokens"] == len(words[k]) and r["train_tokens"] == total and r["base_score"] == pytest.approx(base)
        assert r["score"] < 0 and r["n_known"] == sum(w in training for w in words[k])


def test_language_model_knows_word_order(spark):
    rng = random.Random(3)
    follows = {w: rng.sample(range(40), 3) for w in range(40)}
    rows = []
    for k in range(600):
        words = [rng.randrange(40)]
        while len(words) < 40:
            words.append(rng.choice(follows[words[-1]]))
        rows += [(k, words)]
    held_out = [(k, words) for k, words in rows if zlib.crc32(str(k).encode()) % 7 == 2]
    free = (k for k in range(1000, 9000) if zlib.crc32(str(k).encode()) % 7 == 2)
    mixed = [(next(free), rng.sample(words, 40)) for _, words in held_out]
    docs = spark.createDataFrame([(k, " ".join(f"w{w}" for w in words)) for k, words in rows + mixed], "doc_id long, text string")
    got = _by_id(language_model.score_texts(docs))
    assert all(got[k]["score"] > got[m]["score"] + 20 for (k, _), (m, _) in zip(held_out, mixed))
    assert all(got[k]["score"] > got[k]["base_score"] for k, _ in held_out)


def test_language_model_knows_what_follows_rarer_words(spark, monkeypatch):
    """Each of many names has one word after it; none is common."""
    monkeypatch.setattr(language_model, "COMMON", 50)
    rng = random.Random(4)
    rows = [(k, " ".join(f"name{n} town{n}" for n in rng.sample(range(200), 20))) for k in range(400)]
    free = [k for k in range(1000, 9000) if zlib.crc32(str(k).encode()) % 7 == 2][:40]
    told = [(k, f"name{k % 200} town{k % 200}") for k in free[:20]]
    mixed = [(k, f"name{m % 200} town{(m + 7) % 200}") for k, m in zip(free[20:], free)]
    got = _by_id(language_model.score_texts(spark.createDataFrame(rows + told + mixed, "doc_id long, text string")))
    assert all(got[k]["score"] > got[m]["score"] + 1 for (k, _), (m, _) in zip(told, mixed))


def test_words_after_rarer_ones_are_added_up_over_blocks():
    words, lead = np.array([5, 9, 5], np.uint64), np.array([0, 0, 1, 2, 2])  # the first and the last are one word, in two blocks
    following, customers = np.array([1, 2, 1, 2, 3], np.uint64), np.array([1, 2, 1, 1, 0])
    kinds, served, _ = language_model.served_after(words, lead, following, customers)
    assert kinds.tolist() == [2, 1, 2] and served.tolist() == [1, 3, 1, 3, 0]


def test_language_model_probabilities_add_up(spark):
    """Over texts of one word or none, when no longer ones were seen."""
    texts = ["", *(f"w{n}" for n in range(12))]
    free = (k for k in range(10_000) if zlib.crc32(str(k).encode()) % 7 == 2)
    held_out = [(next(free), text) for text in texts]
    rows = [(k, texts[k % 13]) for k in range(20_000, 24_000) if zlib.crc32(str(k).encode()) % 7 != 2]
    got = _by_id(language_model.score_texts(spark.createDataFrame(held_out + rows, "doc_id long, text string")))
    assert 0.98 < sum(10 ** got[k]["score"] for k, _ in held_out) <= 1.0001


def test_toxicity_learns_terms_and_misspellings(spark):
    rng = random.Random(1)
    rows = []
    for k in range(600):
        term = rng.choice(["grumblefoot", "snarkwit"]) if k % 3 == 0 else ""
        rows.append((k, f"{_text(rng, 30)} {term} {_text(rng, 10)}", int(k % 3 == 0)))
    rows += [(1000, "you snarkwitt indeed", None), (1001, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = _by_id(toxicity.score_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic")))
    held_out = [(got[k]["predicted"], toxic) for k, _, toxic in rows[:600] if got[k]["held_out"]]
    assert len(held_out) > 50 and all(p == t for p, t in held_out)
    assert got[1000]["score"] > got[1001]["score"]


def test_rare_terms_are_learned(spark):
    """A term that one in 75 toxic texts uses, as in a language with few of them."""
    rng = random.Random(2)
    terms = ["grumblefoot"] * 1480 + ["zankwicht"] * 20 + [""] * 2000
    rows = [(f"{_text(rng, 12)} {term} {_text(rng, 4)}", int(term != "")) for term in terms]
    learned = toxicity.learn_terms(spark.createDataFrame(rows, "text string, toxic int"))
    assert sorted(term[:4] for term in learned) == ["grum", "zank"]


def test_empty_tables(spark, empty):
    tokenizer, labels = tokenizer_file(), spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    path = new_run_dir(spark, "no-ids")
    id_files.write_id_files(empty, path, tokenizer, end_id=2)
    results = [
        passages.remove_repeated_passages(empty), leakage.find_leaks(empty, items), toxicity.score_toxicity(empty, labels),
        attribution.count_section_tokens(empty, tokenizer), packing.pack_documents(empty, tokenizer, 0),
        language_model.score_texts(empty), divergence.judge_quality(empty), secrets.scan_secrets(empty),
        near_copies.find_near_copies(empty), id_files.read_id_index(spark, path),
    ]
    assert [r.count() for r in results] == [0] * len(results)
