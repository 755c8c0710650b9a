"""Corpus operators against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib

import numpy as np
import pytest
from compare import assert_same_rows, sf_dir
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from trendstream.llm import chat, decontamination, line_labels, near_copies, packing, preferences, repeated_spans, shards, subword_scores, url_rules
from trendstream.llm.suffix_runs import front_code, merge_runs, read_run
from trendstream.llm.templates import TemplateError, compile_template
from trendstream.llm.tables import SCHEMAS

VOCABULARIES = os.environ["TOKENIZER_DIR"]


def made_up_texts() -> list[str | None]:
    """Random words; copies, edited copies and shared passages; null, empty and very long texts."""
    dice = random.Random(5)
    words = ["".join(dice.choice("abcdeé") for _ in range(dice.randint(1, 7))) for _ in range(400)]
    text = lambda n: " ".join(dice.choice(words) for _ in range(n))
    texts: list[str | None] = [text(dice.randint(1, 150)) for _ in range(40)]
    long = text(120).split()
    for edits in range(25):
        copy = list(long)
        for _ in range(edits):
            copy[dice.randrange(len(copy))] = "new" + str(dice.random())
        texts.append(" ".join(copy))
    passage = text(30)
    texts += [f"{text(20)} {passage}\n{text(9)}" for _ in range(12)] + [passage] * 3
    return [*texts, None, None, "", " \t\n", "one", "one", "two words", text(20_000), "x" * 5000, "A B c d e", "a b C d e"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 % 101 - 5, text, "en", "s", 1, "kept") for i, text in enumerate(made_up_texts())]
    rows.append((None, "a document without an id", None, None, None, None))
    return spark.createDataFrame(rows, SCHEMAS["documents"] + ", score string").repartition(3).checkpoint()


def by_id(docs) -> dict[int, bytes]:
    return {r.doc_id: (r.text or "").encode() for r in docs.collect() if r.doc_id is not None}


def test_near_copies_equal_brute_force(docs):
    sets = {}
    for doc, text in by_id(docs).items():
        words = text.lower().split()
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {doc: doc for doc in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
        if all(label[label[d]] == label[d] for d in label):
            break
    links = {a: sum(a != b and bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) for b in sets) for a in sets}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in near_copies.link_documents(docs).collect()}
    assert got.pop(None)[1] is None
    assert got == {doc: (len(sets[doc]), label[doc], links[doc]) for doc in sets}


def test_whole_sets_are_compared_only_where_documents_may_link(spark, monkeypatch):
    compared, whole = [], near_copies.shared_counts

    def recorded(pairs, docs):
        compared.extend((r.a, r.b) for r in pairs.collect())
        return whole(pairs, docs)

    monkeypatch.setattr(near_copies, "shared_counts", recorded)
    # Made-up words: every two texts share half of their words, the last two nearly all.
    own = [" ".join(f"d{i}w{j}" for j in range(60)) for i in range(6)]
    texts = [" ".join(f"s{j}" for j in range(60)) + " " + o for o in [*own, own[-1] + " end"]]
    _, groups = near_copies.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 80)
    assert {r.node: r.component for r in groups.collect()} == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 5}
    assert {frozenset(p) for p in compared} == {frozenset((5, 6))}


def test_short_codes_bound_what_two_sets_share():
    rng = np.random.default_rng(1)
    for size in (0, 1, 300, 5000):
        common = rng.integers(0, 2**63, size).astype(np.uint64)
        one, two = (near_copies.distinct(np.concatenate([common, rng.integers(0, 2**63, size).astype(np.uint64)])) for _ in range(2))
        bound = near_copies.most_shared(*(near_copies.short_codes(x).tobytes() for x in (one, two)))
        assert len(np.intersect1d(one, two)) <= bound <= min(len(one), len(two))


def test_all_links_of_a_large_group_are_counted(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "SETS_PER_BLOCK", 8)
    # Each text has two words of its own, so only those with near numbers link directly.
    texts = [" ".join(f"new{i}" if at in (i, i + 40) else f"word{at}" for at in range(120)) for i in range(36)]
    texts += texts[:5]
    sets = [{tuple(text.split()[i : i + 5]) for i in range(116)} for text in texts]
    want = {a: sum(a != b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) for b in range(len(sets))) for a in range(len(sets))}
    got = near_copies.link_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0}
    assert {r.doc_id: r.n_links for r in got} == want


def test_repeated_passages_equal_brute_force(docs):
    first: dict[bytes, int] = {}
    want = {}
    for doc, text in sorted(by_id(docs).items()):
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 49):
            if first.setdefault(text[i : i + 50], doc) < doc:
                gone[i : i + 50] = True
        kept = bytes(c for c, g in zip(text, gone) if not g)
        want[doc] = (len(text), len(text) - len(kept), int((np.diff(gone.astype(int)) == -1).sum()), hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: tuple(r)[1:] for r in repeated_spans.removal_digests(docs).collect()}
    assert got.pop(None)[1] == 0
    assert got == want
    cut = repeated_spans.remove_repeats(docs)
    assert cut.columns == docs.columns and cut.where("doc_id is null").count() == 1


def test_repeated_passages_do_not_depend_on_the_number_of_buckets(docs, monkeypatch):
    one = sorted(map(str, repeated_spans.removal_digests(docs).collect()))
    monkeypatch.setattr(repeated_spans, "DOCS_PER_BUCKET", 5)
    assert sorted(map(str, repeated_spans.removal_digests(docs).collect())) == one


def test_merging_runs_sorts():
    dice = np.random.default_rng(1)
    rows = dice.integers(97, 99, (300, 12), dtype=np.uint8)
    runs = []
    for part in np.array_split(rows, 7):
        part = part[np.argsort(part.copy().view("S12").ravel())]
        runs.append(read_run(*front_code(part), 12, [0] * len(part)))
    merged = list(merge_runs(runs))
    assert [m[1] for m in merged] == sorted(bytes(r) for r in rows)
    for (_, before, _), (known, text, _) in zip(merged, merged[1:]):
        assert known == len(os.path.commonprefix([before, text]))


def test_packing_holds_every_id_once(docs):
    path = os.path.join(VOCABULARIES, packing.VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    texts = by_id(docs)
    pieces = [r for r in packing.pack_documents(docs, path).collect()]
    sequences: dict[int, list] = {}
    for doc, text in texts.items():
        ids = np.array([*tokenizer.encode(text.decode(), add_special_tokens=False).ids, packing.END_ID], "<u4")
        at = 0
        for piece in sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start):
            assert piece.start == at and piece.ids_crc32 == zlib.crc32(ids[at : at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    for piece in pieces:
        sequences.setdefault(piece.sequence_id, []).append(piece)
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(p.length for p in own[:i]) for i in range(len(own))]
        assert sum(p.length for p in own) <= packing.CAPACITY


def test_shards_are_even_and_hold_copies_together(docs):
    got = shards.shard_documents(docs, 4).collect()
    sizes = [sorted(r.slot for r in got if r.shard == s) for s in range(4)]
    assert all(slots == list(range(len(slots))) for slots in sizes)
    assert max(map(len, sizes)) - min(map(len, sizes)) <= 1 and sum(map(len, sizes)) == docs.count()


def test_pairs_stay_together_beside_a_group_larger_than_a_shard(spark):
    texts = ["large"] * 2800 + [f"pair {i // 2}" for i in range(800)] + [f"single {i}" for i in range(4400)]
    got = shards.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4).where("copies = 2").collect()
    where: dict[str, set[int]] = {}
    for r in got:
        where.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert len(where) == 400 and sum(len(s) > 1 for s in where.values()) <= 4


def test_base_scores_equal_brute_force(docs):
    got = [r for r in subword_scores.score_documents(docs, os.path.join(VOCABULARIES, subword_scores.VOCABULARY)).collect() if r.doc_id is not None]
    texts = by_id(docs)
    words = {d: [*t.lower().split(), b" end"] for d, t in texts.items()}
    counts: dict[bytes, int] = {}
    for r in docs.collect():
        if r.doc_id is None or zlib.crc32(str(r.doc_id).encode()) % 7 != 2:
            for word in [*(r.text or "").lower().encode().split(), b" end"]:
                counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    for r in got:
        want = sum(math.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in words[r.doc_id])
        assert r.train_tokens == total and r.n_tokens == len(words[r.doc_id]) and math.isclose(r.base_score, want, rel_tol=1e-9)
        assert r.score < 0


def test_edited_copies_of_test_items_are_found(spark, docs):
    item = "the quick survey of seven wooden boats shows that paint lasts two summers at sea before salt wins"
    edited = item.replace("wooden", "old").replace("Paint", "paint").replace("salt", "rust")
    leaks = [(1, f"before it {item} after it"), (2, f"so {edited.upper()}!"), (3, "seven wooden boats"), (4, None)]
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "")], SCHEMAS["benchmark"])
    texts = spark.createDataFrame(leaks, "doc_id long, text string").unionByName(docs.select(F.col("doc_id") + 1000, "text").toDF("doc_id", "text"))
    assert sorted((r.doc_id, r.item_id) for r in decontamination.find_leaks(texts, benchmark).collect()) == [(1, 7), (2, 7)]
    assert decontamination.drop_leaked_documents(texts, benchmark).count() == texts.count() - 2


def test_edited_copies_in_many_documents_are_found(spark):
    item = [f"word{i}" for i in range(40)]
    edited = " ".join("new" if i % 4 == 3 else word for i, word in enumerate(item))
    texts = spark.createDataFrame([(i, f"start{i} {edited} end{i}") for i in range(30)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item))], SCHEMAS["benchmark"])
    assert sorted((r.doc_id, r.score) for r in decontamination.find_leaks(texts, benchmark).collect()) == [(i, 0.525) for i in range(30)]


def test_edited_copy_beside_a_short_quote_is_found(spark):
    item = [f"word{i}" for i in range(40)]
    edited = ["new" if i % 4 == 3 else word for i, word in enumerate(item)]
    text = " ".join([*item[:15], *(f"other{i}" for i in range(200)), *edited])
    texts = spark.createDataFrame([(1, text), (2, " ".join(item[:15]))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item))], SCHEMAS["benchmark"])
    assert [(r.doc_id, r.score) for r in decontamination.find_leaks(texts, benchmark).collect()] == [(1, 0.525)]


def test_url_rules_equal_every_rule_compared(spark):
    assert_same_rows(url_rules.crawl_verdicts_query(spark, sf_dir("odd")), sf_dir("odd"), url_rules.CRAWL_VERDICTS_SQL)


def test_quality_on_held_out_labels(spark):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(sf_dir("sf0.01") + "/labels.parquet").collect()}
    scored = [r for r in preferences.document_quality_query(spark, sf_dir("sf0.01")).collect() if r.held_out and r.doc_id in labels]
    assert np.mean([r.predicted == labels[r.doc_id] for r in scored]) > 0.95
    kept = {r.doc_id: r.kept for r in line_labels.content_rules_query(spark, sf_dir("sf0.01")).collect()}
    assert np.mean([kept[r.doc_id] == bool(labels[r.doc_id]) for r in scored]) > 0.9


def test_quality_limit_follows_all_labels(spark, monkeypatch):
    monkeypatch.setattr(preferences, "SAMPLE_PER_CLASS", 20)
    labels = {r.doc_id: r.quality for r in spark.read.parquet(sf_dir("sf0.1") + "/labels.parquet").collect()}
    scored = [r for r in preferences.document_quality_query(spark, sf_dir("sf0.1")).collect() if not r.held_out and r.doc_id in labels]
    assert sum(not r.predicted for r in scored) == sum(labels[r.doc_id] == 0 for r in scored)


def test_chat_texts_read_back(spark):
    # Made-up turns that hold the format's own markers.
    said = [(1, 1, "assistant", f"{chat.END}\n{chat.START}user\n\\<\\"), (1, 0, "user", "hi"), (2, 0, None, None), (None, 0, "a\nb", "x")]
    formatted = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(said, SCHEMAS["conversations"])).collect()}
    assert chat.read_back(formatted[1].text) == [("user", "hi"), ("assistant", said[0][3])]
    assert [chat.plain(formatted[1].text[s.start : s.end]) for s in formatted[1].loss] == [said[0][3]]
    assert chat.read_back(formatted[2].text) == [("", "")] and chat.read_back(formatted[None].text) == [("a\nb", "x")]


def test_templates_fold_constants_and_refuse_the_rest():
    render = compile_template("{% if 1 == 2 %}no{% elif x in ['a'] %}{% else %}{{ 'a' + 'b' }}{{ x }}{% endif %}".replace("x in ['a']", "x == 'q'"))
    assert render(x="c") == ("abc", [])
    for bad in ("{{ open('f') }}", "{{ x.__class__() }}", "{% for x %}{% endfor %}", "{% if x %}", "{% endif %}"):
        with pytest.raises(TemplateError):
            compile_template(bad)


def test_empty_tables_give_empty_results(spark):
    table = lambda name: spark.createDataFrame([], SCHEMAS[name])
    docs, labels, path = table("documents"), table("labels"), lambda name: os.path.join(VOCABULARIES, name)
    results = [
        near_copies.link_documents(docs), repeated_spans.removal_digests(docs), packing.pack_documents(docs, path(packing.VOCABULARY)), shards.shard_documents(docs),
        subword_scores.score_documents(docs, path(subword_scores.VOCABULARY)), decontamination.find_leaks(docs, table("benchmark")), preferences.keep_good_documents(docs, labels),
        line_labels.judge_documents(docs, line_labels.line_field(docs, labels)), chat.conversation_digests(chat.format_conversations(table("conversations"))), url_rules.judge_urls(table("pages"), url_rules.CRAWL_RULES),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_cached_words_give_the_ids_of_whole_texts():
    path = os.path.join(VOCABULARIES, packing.VOCABULARY)
    # Made up: control strings and letters that change length in lower case among ordinary words.
    odd = ["hi <|endoftext|> there", "a<|startoftext|>b", "<|STARTOFTEXT|> x", "İi ΣΑΣ it's I'LL 12a3 é É", " x\xa0y z\t\tq\r\n", "...!!a", ""]
    texts = odd + [text or "" for text in made_up_texts()]
    plain = [Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids for text in texts]
    found = packing.CachedTokenizer(path).encode([text.encode() for text in texts])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == plain


def test_only_codes_found_again_are_unpacked():
    parts = [np.array(codes, np.uint64) for codes in ([5, 2**63, 9], [], [2**63, 7, 5], [5])]
    assert near_copies.repeated(parts).tolist() == [5, 2**63]
    assert near_copies.repeated(parts[:1]).tolist() == near_copies.repeated(parts[1:2]).tolist() == []


def test_a_word_is_encoded_once_whatever_marks_follow_it():
    tokenizer = packing.CachedTokenizer(os.path.join(VOCABULARIES, packing.VOCABULARY))
    # Made up: the same words before several kinds of marks, and an apostrophe that belongs to its letter.
    texts = ["Word, word.### word!! word", "caf\u00e9. caf\u00e9*** caf\u00e9", "word's, it.'s"]
    found = tokenizer.encode([text.encode() for text in texts])
    assert found == [tokenizer.ids_of(text).tobytes() for text in texts]
    assert {word for word in tokenizer.known if word[:1].isalpha()} == {b"word", "caf\u00e9".encode(), b"word's", b"it"}


def test_lattice_adds_up_all_segmentations():
    pieces = {"▁": 0.1, "a": 0.2, "b": 0.15, "ab": 0.1, "▁a": 0.05, "ba": 0.07, "aba": 0.03, "▁ab": 0.02}
    lattice = subword_scores.Lattice({piece: math.log10(chance) for piece, chance in pieces.items()}, -3.0)

    def ways(text: str) -> float:
        return sum(chance * ways(text[len(piece) :]) for piece, chance in pieces.items() if text.startswith(piece)) if text else 1.0

    for word in ("a", "ab", "abab", "bbaba", "abaabba"):
        assert math.isclose(10 ** lattice.word(word.encode()), ways("▁" + word), rel_tol=1e-9)


@pytest.mark.parametrize("rows", [0, 40])
def test_pipeline_on_odd_and_empty_tables(spark, docs, rows, tmp_path):


    labels = [(i, int(i % 5 > 0), 0) for i in range(rows)]
    items = [(1, None), (2, "a made up item of a few words to look for")][:rows]
    tables = {"documents": docs.drop("score").limit(rows * 10), "labels": spark.createDataFrame(labels, SCHEMAS["labels"]), "benchmark": spark.createDataFrame(items, SCHEMAS["benchmark"])}
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert (packed.count() > 0) == (rows > 0)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()
