"""Each text operator against a brute-force version, and on odd tables. All texts are made up for the tests."""

import base64
import hashlib
import io
import itertools
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlake.llm import language_id, toxicity
from matchlake.llm.components import connected_components
from matchlake.llm.decontamination import contamination
from matchlake.llm.exact_dedup import exact_duplicates
from matchlake.llm.hilbert_shards import hilbert_index, hilbert_shards, name_class, size_class
from matchlake.llm.ngram_join import similar_groups
from matchlake.llm.sentencepiece_codec import PieceModel, decode_texts, encode_texts
from matchlake.llm.suffix_dedup import SuffixFamily, by_crowding, remove_repeated_passages, repeated_spans
from matchlake.llm.suffix_tree_lm import LETTERS, gram_chances, gram_counts, grams, score_sequences, score_texts, single_symbols, word_letters
from matchlake.llm.warc import read_archives, read_records, record_member, write_archives
from matchlake.session import scratch_path

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = ["alpha", "beta", "gamma", "delta", "eins", "zwei", "drei", "ça", "où", "señor", "x", "Yes", "NO"]


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(60)) for _ in range(n))


def odd_texts():
    """Copies, near copies, shared passages, ties, nulls, white space, long and non-ASCII texts."""
    shared, long = prose(1, 90), prose(2, 30_000)
    near = prose(3, 200).split()
    texts = [prose(k, 40 + k) for k in range(20)]
    texts += [shared, shared.upper(), shared, f"{prose(4, 50)} {shared} {prose(5, 50)}", f"{prose(6, 9)} {shared}"]
    texts += [" ".join([*near[:i], "new", *near[i + 1 :]]) for i in (5, 60, 120)] + [" ".join(near)]
    texts += [None, None, "", "", " \n\t ", "a", "a", "Ä", "ä", " ", "123 456", "a" * 1500, "▁ mark  two\r\n spaces ", long, long + "!"]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7, t, None if i % 5 == 0 else "en", None if i % 3 == 0 else f"s{i % 4}", None) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_exact_duplicates(docs):
    groups = defaultdict(list)
    texts = texts_of(docs)
    for k, t in texts.items():
        groups[lower(t)].append(k)
    for blocks in (16, 16_384):
        found = exact_duplicates(docs, blocks).collect()
        assert len(found) == len(texts)
        for r in found:
            own = groups[lower(texts[r.doc_id])]
            assert (r.keep_id, r.group_size, r.kept) == (max(own), len(own), r.doc_id == max(own))
            assert r.text_sha256 == hashlib.sha256(lower(texts[r.doc_id]).encode()).hexdigest()


@pytest.mark.parametrize(("n_words", "percent"), [(4, 85), (5, 80)])
def test_similar_groups(docs, n_words, percent):
    sets, root = {}, {}
    for k, t in texts_of(docs).items():
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(t))
        sets[k] = {tuple(w[i : i + n_words]) for i in range(max(1, len(w) - n_words + 1))} if w else set()
        root[k] = k
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {k: low if v == high else v for k, v in root.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs, n_words, percent).collect()}
    assert found == {k: (len(sets[k]), root[k]) for k in sets}


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1001), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(301), 0), 1000: 1000, 1001: 1000}


def test_contamination(spark, docs):
    passage = prose(1, 90).split()
    items = [(1, " ".join(passage[20:45])), (2, prose(99, 30)), (3, "alpha0 no-such"), (4, None), (5, "..."), (1, " ".join(passage[20:45])), (None, "a")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items:
        w = word.findall(lower(text or ""))
        for i in range(max(0, len(w) - 9) or bool(w)):
            if item is not None:
                windows[tuple(w[i : i + 10])].add(item)
    texts = texts_of(docs)
    for limit in (4_000_000, 200):
        for r in contamination(docs, benchmark, automaton_bytes=limit).collect():
            w = word.findall(lower(texts[r.doc_id]))
            hit, found = set(), set()
            for window, owners in windows.items():
                for i in range(len(w) - len(window) + 1):
                    if tuple(w[i : i + len(window)]) == window:
                        hit |= set(range(i, i + len(window)))
                        found |= owners
            assert (r.n_words, r.n_hit, set(r["items"])) == (len(w), len(hit), found)
            raw = texts[r.doc_id].encode()
            assert {h.word: lower(raw[h.start : h.end].decode()) for h in r.hits} == {i: w[i] for i in hit}


def test_repeated_passages(docs):
    length = 60
    texts = {k: t.encode() for k, t in texts_of(docs).items()}
    counts = Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
    for r in remove_repeated_passages(docs, length).collect():
        text = texts[r.doc_id]
        covered = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                covered[i : i + length] = True
        kept = np.frombuffer(text, np.uint8)[~covered].tobytes()
        runs = int((np.diff(covered.astype(int), prepend=0) == 1).sum())
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(text), int(covered.sum()), runs)
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_passage_in_very_many_texts(spark):
    # A shared header with other text after it, which some pairs of texts also have in common.
    texts = {k: prose(50, 12) + prose(100 + k // (2 if k < 20 else 1), 30) for k in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    strings = Counter(t.encode()[i : i + 60] for t in texts.values() for i in range(len(t.encode()) - 59))
    covered = {(k, b) for k, t in texts.items() for i in range(len(t.encode()) - 59) if strings[t.encode()[i : i + 60]] > 1 for b in range(i, i + 60)}
    for most in (3, 1000):
        spans = repeated_spans(docs, 60, most).collect()
        assert {(r.doc_id, b) for r in spans for b in range(r.start, r.end)} == covered
    segments = spark.createDataFrame([(1,)] * 5 + [(2,)] * 3, "landmark long")
    few, crowded = by_crowding(segments, 3)
    assert ({r.landmark for r in few.collect()}, crowded.count()) == ({2}, 5)


def test_suffix_family_merges_levels():
    draw = random.Random(5)
    family, segments = SuffixFamily(4), []
    for _ in range(40):
        batch = [bytes(draw.choices(b"abc", k=draw.randrange(4, 12))) for _ in range(draw.randrange(1, 6))]
        segments += batch
        family.add(batch)
        assert len(family.levels) <= 8
    counts = Counter(s[i : i + 4] for s in segments for i in range(len(s) - 3))
    assert [list(x) for x in family.repeated] == [[int(counts[s[i : i + 4]] > 1) for i in range(len(s) - 3)] for s in segments]


def test_hilbert_curve_visits_neighbours():
    for dimensions, bits in ((2, 4), (3, 3)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
        order = np.argsort(hilbert_index(cells, bits))
        assert sorted(hilbert_index(cells, bits)) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[order], axis=0)).sum(1) == 1).all()


def test_hilbert_shards(docs):
    places = [name_class(F.col("source")), name_class(F.col("lang")), size_class(F.octet_length("text"))]
    texts = texts_of(docs)
    shards = defaultdict(list)
    for r in hilbert_shards(docs, places, 8).collect():
        shards[r.shard].append(r.slot)
        assert r["size"] == len(texts[r.doc_id].encode()) + 1
    sizes = [len(shards[s]) for s in range(8)]
    assert sum(sizes) == len(texts) and max(sizes) - min(sizes) <= 1
    assert all(sorted(x) == list(range(len(x))) for x in shards.values())


def test_piece_model_equals_the_library(docs):
    import sentencepiece

    own = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = texts_of(docs)
    for r in decode_texts(encode_texts(docs, MODEL), MODEL).collect():
        assert r.text == texts[r.doc_id] and r.n_tokens == len(r.token_ids)
        if "▁" not in r.text:
            assert r.token_ids == own.encode(r.text)
    hard = ["  two  spaces  ", "\n\n x\n", "aaaaaaaaaaaaaaa", "the theory of thethe", "漢字 ok", "\x00", "1234567 89", "don't!!!"]
    draw = random.Random(3)
    hard += ["".join(draw.choices("abehinorst e", k=30)) for _ in range(300)]
    assert [x.tolist() for x in PieceModel(MODEL).encode(hard)] == own.encode(hard)


def test_archives_round_trip(spark):
    rows = [(1, "http://a/1", "same"), (5, "http://a/ü b\n", "same"), (3, None, None), (4, "u", ""), (6, "u", "é" * 90_000), (7, "u", "\r\n\r\n"), (None, "u", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in read_archives(write_archives(pages, scratch_path(spark, "archives"))).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        1: ("revisit", 5), 5: ("response", None), 3: ("revisit", 4), 4: ("response", None), 6: ("response", None),
        7: ("response", None), None: ("response", None)}
    for page_id, url, html in rows:
        payload = (html or "").encode()
        assert found[page_id].url == url and found[page_id].payload_bytes == len(payload) and found[page_id].intact
        assert found[page_id].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_repeated_page_ids_get_a_record_each(spark):
    """Made-up pages: one id with two payloads, and a repeated row; extra columns have the names of the results."""
    rows = [(1, "u", "same", "x"), (1, "u", "other", "x"), (2, "u", "same", "x"), (2, "u", "same", "x"), (3, "u", "other", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    found = read_archives(write_archives(pages, scratch_path(spark, "archives"))).collect()
    assert sorted((r.page_id, r.payload_bytes, r.refers_to or 0) for r in found) == [(1, 4, 2), (1, 5, 3), (2, 4, 0), (2, 4, 0), (3, 5, 0)]
    assert read_archives(write_archives(pages.limit(0), scratch_path(spark, "archives"))).count() == 0


def test_damaged_archives_are_noticed():
    good = record_member(1, "u", b"payload", None, "2026-01-01T00:00:00Z")
    assert [r["payload"] for r in read_records(io.BytesIO(good + good))] == [b"payload"] * 2
    with pytest.raises(ValueError, match="ends inside"):
        list(read_records(io.BytesIO(good[:-9])))


def test_toxicity_learns_from_document_labels():
    draw = random.Random(2)
    texts, labels = [], []
    for k in range(400):
        sentences = [" ".join(draw.choices(WORDS, k=6)) for _ in range(draw.randrange(1, 9))]
        if k % 3 == 0:
            sentences.insert(draw.randrange(len(sentences) + 1), f"x grumblefix{draw.choice(['', 'es', 'ed'])} alpha")
        texts.append(". ".join(sentences).encode())
        labels.append(int(k % 3 == 0))
    model = toxicity.fit(texts[:300], labels[:300], [1.0] * 300)
    assert model.word_weight(b"grumblefixing") > 3 > abs(model.word_weight(b"alpha")) + 1


def test_toxicity_scores(spark, docs):
    weights = np.zeros(toxicity.N_FEATURES)
    weights[toxicity.word_features(b"zwei")] = 2.0
    text = "Fine words. Zwei bad ones! fine"
    more = docs.union(spark.createDataFrame([(-1, text, None, None, None)], DOCS))
    found = {r.doc_id: r for r in toxicity.score_toxicity(more, toxicity.ToxicityModel(weights, -6.0)).collect()}
    assert [text[s.start : s.end] for s in found[-1].offending] == [" Zwei bad ones"] and found[-1].predicted == 1
    assert all(0 <= r.score <= 1 for r in found.values())


def test_network_gradient():
    net = language_id.ByteNetwork.fresh(["a", "b", "c"], 4)
    net.parts = {k: v.astype(float) for k, v in net.parts.items()}
    words, labels, column = [b"hello", b"ab", b"xyzzyl"], np.array([0, 1, 2]), np.arange(3)

    def loss():
        p, real, *_ = net._positions(words)
        return -(np.log(p[:, column, labels]) * real).sum() / real.sum()

    p, real, _, kept, kept_back, mirror = net._positions(words)
    p[:, column, labels] -= 1
    slopes = (p * (real / real.sum())[:, :, None]) @ net.parts["out"].T
    grads = {k: np.zeros_like(v) for k, v in net.parts.items()}
    net._learn("ahead", kept, slopes[:, :, :4], grads)
    net._learn("back", kept_back, slopes[:, :, 4:][mirror, column] * real[:, :, None], grads)
    for name, at in (("ahead_hidden", (1, 5)), ("back_hidden", (2, 9)), ("ahead_in", (ord("l"), 2)), ("back_in", (ord("l"), 7))):
        values, ends = net.parts[name], []
        before = values[at]
        for step in (1e-4, -1e-4):
            values[at] = before + step
            ends.append(loss())
        values[at] = before
        assert grads[name][at] == pytest.approx((ends[0] - ends[1]) / 2e-4, rel=1e-3, abs=1e-9)


def test_language_id_on_held_out_texts(spark):
    stems = {"en": ["the", "ing", "th", "ow"], "de": ["sch", "ung", "ei", "ß"], "fr": ["eau", "ou", "ç", "tre"]}
    draw = random.Random(4)
    rows = [(i, " ".join("".join(draw.choices(stems[lang], k=3)) for _ in range(20)), lang, None, None)
            for i in range(240) for lang in [draw.choice(list(stems))]]
    table = spark.createDataFrame(rows + [(900, None, "en", None, None), (901, "12 !?", "en", None, None)], DOCS)
    net = language_id.train_network(table.where("doc_id % 4 <> 0"))
    found = {r.doc_id: r for r in language_id.identify_languages(table, net).collect()}
    held_out = [r for r in rows if r[0] % 4 == 0]
    assert sum(found[r[0]].lang_pred == r[2] for r in held_out) >= 0.9 * len(held_out)
    assert found[900].lang_pred == found[901].lang_pred == "und"


def test_suffix_tree_is_a_distribution(spark):
    words = [w.encode() for w in ["abab", "abba", "baba", "ab", "cab", "abc"] * 20]
    lines = [context + bytes([x]) for context in (b"", b"a", b"ab", b"zab", b"abab", b"zz") for x in range(256)]
    texts = spark.createDataFrame([(w, True) for w in words] + [(w, False) for w in [*lines, b"bbbb", b"xyz"]], "text binary, trains boolean")
    root = single_symbols(gram_counts(texts, LETTERS, 0).withColumn("chance", F.lit(-np.log10(256))))
    chances = {least: {r.code: r.chance for r in gram_chances(texts, LETTERS, root, least).collect()} for least in (8.0, 1e9)}
    assert chances[8.0] != chances[1e9]
    # The last letter of each line, which the space after it follows.
    symbols, sizes = word_letters(lines)
    last = grams(symbols, sizes, 4, 4)[0].view(np.int64)[np.cumsum(sizes - 4) - 2].reshape(-1, 256)
    for found in chances.values():
        for codes in last.tolist():
            assert sum(10 ** found[c] for c in codes) == pytest.approx(1)
    words = spark.createDataFrame([(1, 0, b"abab"), (2, 0, b"bbbb"), (3, 0, b"xyz")], "row long, label long, text binary")
    score = {r.row: r.score for r in score_sequences(words, LETTERS, gram_chances(texts, LETTERS, root)).collect()}
    assert score[1] > score[2] > score[3]


def test_word_contexts_change_scores(spark):
    # "left" is followed by "one", "right" by "two", so the order of words matters beyond their counts.
    rows = [(k, ("left one right two ", "right two left one ")[k % 2] * 5) for k in range(40)] + [(40, "left one"), (41, "left two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in score_texts(docs, docs.where("doc_id < 40")).collect()}
    assert found[40].base_score == pytest.approx(found[41].base_score)
    assert found[40].score > found[41].score + 1


def test_rare_contexts_of_a_large_corpus_count(spark):
    # Among 4.5 million words, each of these pairs stands once.
    filler = spark.range(450).select("id", F.expr("repeat('tick tock ', 5000)").alias("text"))
    rare = spark.createDataFrame([(1000, "left one tick right two tick one tick two tick left tick right")], "id long, text string")
    docs = spark.createDataFrame([(1, "left one"), (2, "left two")], "doc_id long, text string")
    found = {r.doc_id: r for r in score_texts(docs, filler.union(rare)).collect()}
    assert found[1].base_score == pytest.approx(found[2].base_score)
    assert found[1].score > found[2].score + 1


def test_contexts_of_all_words_count(spark):
    # Ten thousand words are more frequent than "left" and "right", which still tell what follows.
    common = " ".join(f"w{k}" for k in range(10_000))
    rows = [(k, common) for k in range(12)] + [(20, "left one " * 9 + "right two " * 9), (21, "left one"), (22, "left two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in score_texts(docs, docs.where("doc_id < 21")).collect()}
    assert found[21].base_score == pytest.approx(found[22].base_score)
    assert found[21].score > found[22].score + 1


def test_language_model_scores(docs):
    from math import log10

    texts = {k: lower(t).encode().split() + [b""] for k, t in texts_of(docs).items()}
    counts = Counter(w for k, t in texts.items() if k % 2 for w in t)
    n, v = sum(counts.values()), len(counts)
    for r in score_texts(docs, docs.where("doc_id % 2 = 1")).collect():
        own = texts[r.doc_id]
        assert (r.n_tokens, r.train_tokens, r.n_known) == (len(own), n, sum(counts[w] > 0 for w in own))
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 1) / (n + v + 1)) for w in own))
        assert r.score < 0


def odd_tables(spark):
    """An empty table, and one with rows repeated, ids missing, and more columns under names that operators use."""
    extra = "block string, token int, family string, score string, n string, digest int"
    rows = [(1, "a b c d e f", "en", "s", 1), (1, "a b c d e f", "en", "s", 1), (None, "a b", None, None, None),
            (None, None, None, None, None), (2, None, "de", "s", 0), (3, "A b c d e F", None, None, None)]
    full = spark.createDataFrame([(*r, None, None, None, "x", None, None) for r in rows], f"{DOCS}, {extra}")
    return [spark.createDataFrame([], DOCS), full]


def test_odd_tables(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, toxic int")
    for table in odd_tables(spark):
        n, ids = table.count(), table.where("doc_id IS NOT NULL").select("doc_id").distinct().count()
        assert exact_duplicates(table).count() == ids
        assert similar_groups(table).count() == n
        assert contamination(table, benchmark).where("NOT contaminated").count() == n
        assert remove_repeated_passages(table).where("n_removed = 0").count() == n
        assert hilbert_shards(table, [name_class(F.col("source"))], 8).count() == n
        assert encode_texts(table, MODEL).count() == n
        assert toxicity.score_toxicity(table, toxicity.fit_on(table, labels)).count() == n
        assert language_id.identify_languages(table, language_id.train_network(table)).count() == n
        assert score_texts(table, table).count() == n


def test_long_words_encode_in_memory_that_grows_with_their_length():
    model = PieceModel(MODEL)
    word = "".join(random.Random(5).choice("abcdefgh漢字かな") for _ in range(200_000))
    tracemalloc.start()
    ids = model.encode([word])[0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert model.decode(ids) == word
    assert peak < 600 * len(word)


def test_toxic_text_is_found_anywhere_in_a_run_of_letters():
    weights = np.zeros(toxicity.N_FEATURES)
    weights[toxicity.word_features("毒毒毒毒毒".encode())] = 5.0
    model = toxicity.ToxicityModel(weights, -3.0)
    assert model.word_weight(("好" * 500 + "毒毒毒毒毒").encode()) > 3


def test_a_benchmark_in_parts_keeps_every_row(spark):
    """Made-up rows that share an id, or have none, and equally many words."""
    rows = [(1, "a b c"), (1, "x y z"), (None, "a b c"), (None, "q q q"), (2, "x y z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "a b"), (2, "y z")], "item_id long, text string")
    whole, parts = (sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in contamination(docs, benchmark, automaton_bytes=n).collect())
                    for n in (10**6, 2))
    assert len(parts) == 5 and parts == whole
