"""Operators on texts against plain versions of the same rules. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from plover.llm import bpe, components, decontaminate, jobs, language, pii, repeats, shingle_join, suffixes, token_store, toxicity


def texts(spark, rows):
    """A table of texts with an extra column whose name an operator also uses."""
    return spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, score int")


ODD = [(1, None), (2, ""), (3, " \n"), (4, "..."), (None, "word"), (5, "same text here"), (5, "same text here"), (6, "long " * 30_000)]


def test_language_backs_off_to_ngrams(spark):
    english = "the weather is nice and the river was cold with ice on the bridge"
    german = "das wetter ist schön und der fluss war kalt mit eis auf der brücke"
    learned = spark.createDataFrame([(i, t, lang) for i in range(20) for t, lang in ((english, "en"), (german, "de"), (None, "en"), (english, None))],
                                    "doc_id long, text string, lang string")
    model = language.fit_language_model(learned)
    docs = texts(spark, [*ODD, (10, "the river"), (11, "Brücken und Flüsse"), (12, "weathers")])
    got = {r.doc_id: r for r in language.identify_language(docs, model).collect()}
    assert [got[i].lang_pred for i in (10, 11, 12)] == ["en", "de", "en"]
    assert {got[i].lang_pred for i in (1, 2, 3, 4)} == {"und"} and all(0 <= r.score <= 1 for r in got.values())
    nobody = language.fit_language_model(learned.limit(0))
    assert language.identify_language(docs, nobody).where("lang_pred <> 'und'").isEmpty()


def test_language_on_held_out_documents(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    held = jobs.document_languages(spark, root).where("held_out").join(docs, "doc_id").where("lang IS NOT NULL")
    assert held.where("lang = lang_pred").count() >= 0.97 * held.count()


def edit_distance(pattern: str, text: str) -> tuple[int, int]:
    before = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        row = [i]
        for j, b in enumerate(text, 1):
            row.append(min(before[j - 1] + (a != b), before[j] + 1, row[-1] + 1))
        before = row
    return min(before), before.index(min(before))


def test_bit_parallel_distance():
    rng = random.Random(1)
    for _ in range(300):
        pattern, text = ("".join(rng.choices("abc", k=rng.randint(low, 20))) for low in (1, 0))
        assert decontaminate.Pattern(pattern, len(pattern)).search(text) == edit_distance(pattern, text)


def test_edited_passages_are_found(spark):
    item = "Which of the two rivers, seen from the old bridge, carries more water in the spring?"
    edited = item.upper().replace("OLD", "ODL").replace("  ", " ")
    docs = texts(spark, [*ODD, (20, f"before {item} after"), (21, f"x\n{edited} y"), (22, item[:40]), (23, item[:45] + " and something else altogether follows here")])
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "short")], "item_id long, text string")
    found = decontaminate.find_passages(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.distance) for r in found) == [(20, 1, 0), (21, 1, 2)]
    assert decontaminate.drop_contaminated(docs, benchmark).count() == docs.count() - 2
    blocks = decontaminate.find_passages(docs, benchmark, block_chars=40)
    assert blocks.count() == 2


def test_short_items_are_found_as_whole_words(spark):
    benchmark = spark.createDataFrame([(1, "Who wrote  Emma?"), (2, "art"), (3, " "), (4, "2+2=")], "item_id long, text string")
    docs = texts(spark, [(1, "Q: who wrote emma? A: Austen"), (2, "who wrote emmas?"), (3, "start party"), (4, "party (Art)"), (5, "12+2=14"), (6, "2+2= x"), (7, None)])
    found = decontaminate.find_passages(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.distance, r.passage) for r in found) == [(1, 1, 0, "who wrote emma?"), (4, 2, 0, "art"), (6, 4, 0, "2+2=")]
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()) == [2, 3, 5, 7]


def luhn(digits: str) -> bool:
    values = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def base_spans(text: str | None) -> str:
    digits = lambda hit: re.sub("[^0-9]", "", hit)
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda h: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda h: all(int(x) <= 255 for x in h.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda h: 14 <= len(digits(h)) <= 19 and luhn(digits(h))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda h: 10 <= len(digits(h)) <= 15)]
    found = [(m.start(), i, kind, m.end()) for i, (kind, pattern, valid) in enumerate(rules)
             for m in re.finditer(pattern, text or "") if valid(m.group())]
    return ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(found))


def test_personal_data_spans(spark):
    rows = [*ODD, (30, "é a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.1.1 4111 1111 1111 1111- 4111111111111112"), (31, "x@y.com " * 300 + "+1 (453) 555-6570"),
            (32, "call 555-123-4567, IBAN DE89 3704 0044 0532 0130 00, DE88370400440532013000, ssn 123-45-6789; 123-45-6789")]
    found = pii.find_personal_data(texts(spark, rows)).select("doc_id", "text", pii.spans_text("base_spans").alias("base"), pii.spans_text("spans").alias("all"))
    got = found.collect()
    assert all(r.base == base_spans(r.text) for r in got)
    more = next(r for r in got if r.doc_id == 32)
    assert Counter(s.split(":")[0] for s in more.all.split(",")) == {"phone": 1, "iban": 1, "ssn": 1}
    clean = {r.doc_id: r.text for r in pii.redact(texts(spark, rows)).collect()}
    assert clean[1] is None and clean[31].endswith("<EMAIL> <PHONE>") and "3704 0044" not in clean[32]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(jobs.tokenizer_path())


def test_automaton_agrees_with_merging(tokenizer):
    with open(jobs.tokenizer_path(), encoding="utf-8") as file:
        source = file.read()
    automaton, table = bpe.TokenAutomaton(source), token_store.TokenTable(source, limit=500)
    rng = random.Random(2)
    parts = ["a", "th", "e", "ing", "'s", "é", "Σ", "İ", "中", "🙂", "12", "_", "́", "<|endoftext|>", "aaaa", "...", "\x1d", " ", "A"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        ids = [int(i) for c in bpe.chunks(text) for i in np.frombuffer(automaton.encode_chunk(c), "<u4")]
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(table.ids_of([text])[0], "<u4").tolist() == ids
        assert automaton.decode(ids) == tokenizer.decode(ids, skip_special_tokens=False)


def test_round_trip_and_store(spark, tokenizer, tmp_path):
    docs = texts(spark, ODD)
    coded = bpe.decode(bpe.encode(docs, jobs.tokenizer_path()), jobs.tokenizer_path()).collect()
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids for _, t in ODD]
    assert [r.ids for r in coded] == want
    assert [r.decoded for r in coded] == [tokenizer.decode(i, skip_special_tokens=False) for i in want]
    assert bpe.encode(docs, jobs.tokenizer_path(), decoded="decoded").collect() == coded
    token_store.write_tokens(docs, jobs.tokenizer_path(), str(tmp_path / "store"), 2)
    at, expected = 0, []
    for (doc_id, _), ids in sorted(zip(ODD, want), key=lambda x: (x[0][0] or 0, x[0][1] or "")):
        data = np.array([*ids, 2], "<u4").tobytes()
        expected.append((doc_id, at, zlib.crc32(data)))
        at += len(data) // 4
    got = sorted(token_store.read_tokens(spark, str(tmp_path / "store")).collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.start, zlib.crc32(bytes(r.ids))) for r in got] == expected
    ids = np.arange(200_000, dtype="<u4") * 7919
    assert (token_store.unpack(token_store.pack(ids)) == ids).all()


def test_toxicity_learns_a_pair_of_words(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        words = rng.choices("one two three four five six seven eight".split(), k=12)
        rows.append((i, " ".join([*words, *(["bad", "word"] if i % 4 == 0 else ["word", "bad"])]), i % 4 == 0))
    docs = texts(spark, [(i, t) for i, t, _ in rows])
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels.where("doc_id < 300"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scores[i] >= 0.5) == y for i, _, y in rows[300:]) and len(model[0]) < 2000
    odd = toxicity.score_toxicity(texts(spark, ODD), toxicity.fit_toxicity(docs, labels.limit(0))).collect()
    assert {r.score for r in odd} == {0.5}


def components_of(size: int, links) -> list[int]:
    label = list(range(size))
    for a, b in links:
        old, new = max(label[a], label[b]), min(label[a], label[b])
        label = [new if x == old else x for x in label]
    return label


def test_prefix_tree_links():
    rng = np.random.default_rng(4)
    for turn in range(150):
        bases = [rng.choice(60, rng.integers(1, 40), replace=False) for _ in range(3)]
        sets = [np.unique(np.append(bases[rng.integers(3)][rng.integers(0, 2):], rng.integers(0, 60, rng.integers(1, 4)))).astype(np.uint64)
                for _ in range(rng.integers(2, 25))]
        split = int(rng.integers(0, len(sets))) if turn % 2 else 0
        alike = lambda a, b: (lambda n: 100 * n >= 80 * (len(a) + len(b) - n))(len(np.intersect1d(a, b)))
        pairs = [(i, j) for i in range(len(sets)) for j in range(i + 1, len(sets)) if alike(sets[i], sets[j]) and (not split or i < split <= j)]
        assert components_of(len(sets), shingle_join.link_sets(sets, split)) == components_of(len(sets), pairs)


def test_connected_components(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(60)] + [(rng.randint(100, 160), rng.randint(100, 160)) for _ in range(40)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = components_of(161, links)
    assert got == {i: want[i] for pair in links if pair[0] != pair[1] for i in pair}


def near_classes(rows):
    sets = []
    for _, text in rows:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")) if w]
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 80 * len(a | b)]
    label = components_of(len(rows), links)
    smallest = lambda i: min((rows[j][0] for j in range(len(rows)) if label[j] == label[i] and rows[j][0] is not None), default=None)
    return sorted(((d, len(sets[i]), smallest(i)) for i, (d, _) in enumerate(rows)), key=str)


def test_near_duplicate_classes(spark):
    rng = random.Random(6)
    rows = [(i, t) for i, t in ODD if i != 6]
    for family in range(6):
        base = [rng.choice("abcdefgh") + str(rng.randint(0, 400)) for _ in range(rng.choice([4, 30, 120]))]
        for _ in range(12):
            words = list(base)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = "edit" + str(rng.randint(0, 99))
            rows.append((100 + len(rows), " ".join(words)))
    got = [tuple(r) for r in shingle_join.near_duplicate_classes(texts(spark, rows)).collect()]
    assert sorted(got, key=str) == near_classes(rows)
    assert shingle_join.near_duplicate_classes(texts(spark, rows).limit(0)).isEmpty()


def test_suffix_array():
    rng = np.random.default_rng(7)
    for turn in range(200):
        data = np.tile(rng.integers(0, rng.integers(2, 6), rng.integers(1, 150)).astype(np.uint8), 1 + turn % 3)
        assert suffixes.suffix_array(data, 1000).tolist() == sorted(range(len(data)), key=lambda i: data[i:].tobytes())


def check_removed(spark, rows):
    """Compare with a set of all windows, read in the order of the documents."""
    seen, want = set(), []
    for doc_id, text in sorted(rows, key=lambda r: r[0] or 0):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = True
            seen.add(data[i:i + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want.append((doc_id, len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) > 0).sum()), hashlib.sha256(kept).hexdigest()))
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in repeats.remove_repeats(texts(spark, rows)).collect()]
    assert sorted(got, key=lambda r: r[0] or 0) == want


def test_repeated_bytes_are_removed(spark):
    rng = random.Random(8)
    passage = "".join(rng.choices("abcdef é", k=300))
    rows = [(1, None), (2, ""), (3, passage), (4, "x" * 99), (5, "new " + passage[40:200] + " text " + passage[:120]), (6, "ab" * 400),
            (7, passage), (8, passage[:99]), (None, "start " + passage[250:] + "y" * 120)]
    check_removed(spark, rows)


def test_common_passage_in_many_surroundings(spark):
    rng = random.Random(9)
    passage = "".join(rng.choices("abcdefgh", k=140))
    noise = ["".join(rng.choices("ijklmnop", k=90)) for _ in range(2600)]
    rows = [(i, a + passage + b) for i, (a, b) in enumerate(zip(noise[::2], noise[1::2]), 1)]
    rows += [(2000 + i, rows[i // 2][1]) for i in range(40)] + [(None, passage[:110] + "é")]
    check_removed(spark, rows)


def test_rows_with_one_id_and_text_are_one_document(spark):
    text = "".join(random.Random(10).choices("abcdefgh", k=400))
    assert [r.n_removed for r in repeats.remove_repeats(texts(spark, [(1, text), (1, text)])).collect()] == [0, 0]


@pytest.mark.parametrize("mark", [0, int(repeats.MARK)])
def test_copies_do_not_meet_in_one_shard(mark):
    rng = random.Random(11)
    passage = "".join(rng.choices("abcdefgh", k=400))
    starts = (repeats.segments(np.frombuffer(passage.encode(), np.uint8))[1] + mark).astype("<u4").tobytes()
    batch = pa.RecordBatch.from_arrays([pa.array(range(3000)), pa.array([5] * 3000), pa.array([passage] * 3000), pa.array([[starts]] * 3000)],
                                       names=["doc", "digest", "text", "found"])
    sent = pa.Table.from_batches(repeats._cut_segments([batch])).to_pylist()
    assert {r["doc"] for r in sent if r["bytes"]} == {0}
    assert max(Counter(r["key"] for r in sent if r["bytes"]).values()) == 1
    assert sorted((r["doc"], r["start"], r["end"]) for r in sent if not r["bytes"]) == [(i, 0, 400) for i in range(1, 3000)]


def test_copies_leave_nothing_to_compare():
    rng = random.Random(12)
    text, other = ("".join(rng.choices("abcdefgh", k=2000)) for _ in range(2))
    docs = pa.RecordBatch.from_arrays([pa.array(range(4)), pa.array([5] * 4), pa.array([text, text, other, text])], names=["doc", "digest", "text"])
    found = pa.Table.from_batches(repeats._repeated_anchors(repeats._anchors(3)([docs]))).to_pylist()
    starts = repeats.segments(np.frombuffer(text.encode(), np.uint8))[1].tolist()
    assert sorted((r["doc"], r["again"]) for r in found) == [(doc, s) for doc in (1, 3) for s in starts]
    assert all(r["start"] is None for r in found)


def test_number_signs_are_no_letters(spark):
    learned = spark.createDataFrame([(i, "the river was cold", "en") for i in range(5)], "doc_id long, text string, lang string")
    docs = texts(spark, [(1, "½"), (2, "② ③ ²"), (3, "the ²")])
    got = {r.doc_id: r.lang_pred for r in language.identify_language(docs, language.fit_language_model(learned)).collect()}
    assert got == {1: "und", 2: "und", 3: "en"}


def test_rare_characters_split_as_in_the_library():
    path = jobs.tokenizer_path()
    with open(path, encoding="utf-8") as file:
        automaton = bpe.TokenAutomaton(file.read())
    library = Tokenizer.from_file(path)
    for start in range(0x21, 0x20000, 7):
        text = f"a{chr(start)}1" if not 0xD800 <= start < 0xE000 else "a"
        for piece in bpe.chunks(text):
            assert np.frombuffer(automaton.encode_chunk(piece), "<u4").tolist() == library.encode(piece, add_special_tokens=False).ids, hex(start)


def test_benchmark_items_of_all_lengths_follow_one_rule(spark):
    words = "seven brown foxes crossed the icy bridge at dawn"
    benchmark = spark.createDataFrame([(n, words[:n]) for n in (5, 19, 20, 29, 30, 41)], "item_id long, text string")
    edit = lambda n: words[:n - 2] + "#" + words[n - 1:n]
    rows = [(n, f"so {words[:n]} it") for n in (5, 19, 20, 29, 30, 41)] + [(100 + n, f"so {edit(n)} it") for n in (5, 19, 20, 29, 30, 41)]
    rows += [(205, f"so {words[:5]}th it"), (220, f"so {words[:20]}x it")]
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_passages(texts(spark, rows), benchmark).collect()}
    for n in (5, 19, 20, 29, 30, 41):
        assert (n, n) in found and ((100 + n, n) in found) == (n >= 20)
    assert (205, 5) not in found and (220, 20) in found


def test_redaction_of_very_long_texts(spark):
    parts = [f"mail{i}@host{i}.org or 10.0.0.{i % 256} " for i in range(8_000)]
    text = "".join(parts)
    clean = pii.redact(texts(spark, [(1, text), (2, "x" * 4095 + " a@b.org"), (3, None)])).orderBy("doc_id").collect()
    assert clean[0].text == "<EMAIL> or <IP> " * 8_000
    assert clean[1].text in ("x" * 4095 + " <EMAIL>",) and clean[2].text is None


def test_common_prefixes():
    rng = random.Random(8)
    data = bytes(rng.choices(b"ab", [9, 1], k=600))
    order = suffixes.suffix_array(np.frombuffer(data, np.uint8), 20)
    order = order[order <= len(data) - 20]
    found = suffixes.common_prefixes(np.frombuffer(data, np.uint8), order, 20)
    for before, start in zip(order.tolist(), order[1:].tolist()):
        assert found[start] == len(os.path.commonprefix([data[before:before + 20], data[start:start + 20]]))
