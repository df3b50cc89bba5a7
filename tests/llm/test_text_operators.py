"""Text operators against plain Python versions, on small rows that include odd ones."""

import os
import random

import brute
import numpy as np
import pytest

import corpus_pipeline
from quarry.llm import (chat_format, decontamination, near_duplicates, packing, personal_data, quality, secret_scan,
                        token_counts, toxicity)

DOCS = "doc_id long, text string, spans string, source string"


def docs_frame(spark, rows):
    """Documents with two further columns, one of which clashes with a name that operators use."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCS)


def prose(seed, words=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(words))


def edited(text, seed, edits):
    rng = random.Random(seed)
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10 ** 6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def copies():
    base = prose(1)
    rows = [(10 * i, edited(base, i, i % 5)) for i in range(40)]
    rows += [(i + 1, prose(100 + i)) for i in range(0, 60, 2)]
    rows += [(401, base), (402, base.upper()), (403, None), (404, ""), (405, " \n"), (406, "one two"),
             (407, "One  two"), (408, "x" * 50_000), (409, prose(7, 20_000)), (410, edited(prose(7, 20_000), 3, 50))]
    return rows


def test_near_duplicates_match_all_pairs(spark, copies):
    got = near_duplicates.near_duplicates(docs_frame(spark, copies)).collect()
    expected = brute.near_duplicate_groups(dict(copies))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_pipeline_drops_copies_of_four_fifths(spark):
    base = prose(1, 204).split(" ")
    # Each changed word touches five of 200 shingles: 180 of 220 stay shared, a similarity of 0.82.
    copy = [f"new{i}" if i in (40, 80, 120, 160) else w for i, w in enumerate(base)]
    rows = [(1, " ".join(base)), (2, " ".join(copy)), (3, prose(2))]
    kept = corpus_pipeline.drop_near_duplicates(spark, docs_frame(spark, rows), "").collect()
    assert {r.doc_id for r in kept} == {1, 3}
    for percent, groups in ((80, {1: 1, 2: 1, 3: 3}), (85, {1: 1, 2: 2, 3: 3})):
        got = near_duplicates.near_duplicates(docs_frame(spark, rows), percent).collect()
        assert {r.doc_id: r.component_id for r in got} == groups
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute.near_duplicate_groups(dict(rows), percent)


def test_near_duplicates_of_nothing_and_null_ids(spark):
    assert near_duplicates.near_duplicates(docs_frame(spark, [])).count() == 0
    rows = near_duplicates.near_duplicates(docs_frame(spark, [(None, "a b"), (3, "a b"), (3, "a b")])).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in rows) == [(0, True), (3, True), (3, True)]


def test_sketch_agreement_follows_similarity():
    rng = np.random.default_rng(5)
    shared = rng.integers(0, 2 ** 63, 800).astype(np.uint64)
    own = rng.integers(0, 2 ** 63, (2, 100)).astype(np.uint64)
    one, two = near_duplicates.sketch_registers([np.concatenate([shared, o]) for o in own], 2048)
    assert abs((one == two).mean() - 0.8) < 0.05


def test_myers_distance_equals_dynamic_programming():
    rng = random.Random(4)
    for _ in range(150):
        pattern = "".join(rng.choice("abc") for _ in range(rng.randint(1, 70)))
        text = "".join(rng.choice("abc") for _ in range(rng.randint(0, 90)))
        row = list(range(len(pattern) + 1))
        best = row[-1]
        for c in text:
            new = [0]
            for j, p in enumerate(pattern):
                new.append(min(row[j] + (p != c), row[j + 1] + 1, new[j] + 1))
            row = new
            best = min(best, row[-1])
        assert decontamination.best_match(pattern, text) == best


def test_leaks_with_and_without_edits(spark):
    item = prose(50, 30)
    damaged = item.replace("a", "", 3)
    rows = [(1, f"{prose(51)} {item.upper()}! {prose(52)}"), (2, f"{prose(53)} {damaged}"), (3, prose(54)),
            (4, None), (5, ""), (5, item), (6, item[:len(item) // 2])]
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (None, prose(54)), (4, "short")], "item_id long, text string")
    got = decontamination.contaminated(docs_frame(spark, rows), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(1, 1), (2, 1), (5, 1)]
    assert decontamination.contaminated(docs_frame(spark, rows), items.filter("false")).count() == 0


def test_known_secrets_match_plain_regular_expressions(spark):
    # All credentials here are made up for the test.
    key, value = "AKIA" + "Q7" * 8, "9f" * 14
    texts = ["", None, "plain words", f"é password = '{value}' and {key}", f"TOKEN:abc secret=token:abcdefg {value}",
             f"api_key={'Zx9' * 9}", "token=short", "AKIA123 " + "a" * 23, f"{value}{value}", "x" * 60_000]
    found = secret_scan.find_secrets(docs_frame(spark, list(enumerate(texts)))).select("doc_id", "secrets").collect()
    for row in found:
        known = [tuple(s) for s in row.secrets if s.kind != "entropy"]
        assert known == brute.known_secrets(texts[row.doc_id])


def test_random_strings_are_found_and_words_are_not(spark):
    # Made-up key material.
    random_value = "q8Zr2LxV0pNw7TfKc5Yb3HdJ"
    rows = [(1, f"see {random_value} here"), (2, "internationalisation1 overcomplicatedwordlike"),
            (3, "123e4567-e89b-12d3-a456-426614174000 zzzzzzzzzzzzzzzzzzzzzzzz1")]
    cleaned = {r.doc_id: r.text for r in secret_scan.without_secrets(docs_frame(spark, rows)).collect()}
    assert cleaned == {1: "see [secret] here", 2: rows[1][1], 3: rows[2][1]}


def test_personal_data_matches_plain_regular_expressions(spark):
    # Invented addresses and numbers.
    texts = ["", None, "mail a.b@x-y.example.com_c@d.ef now", "ip 10.0.0.1 and 300.1.1.1 and 1.2.3.4.5",
             "pay 4539 1488 0343 6467 or 4539148803436468", "call +1 (555) 010-9999 or +12", "@ a@b @c.d", "é x@y.zz"]
    found = personal_data.find_personal_data(docs_frame(spark, list(enumerate(texts)))).collect()
    for row in found:
        assert [(s.kind, s.start, s.end) for s in row.spans] == brute.personal_data(texts[row.doc_id])


def test_terms_that_disclose_an_entity_are_found(spark):
    # Invented people: one nickname always stands next to one address.
    rows = [(i, f"{prose(i, 12)} zorblax wrote from zor@mail.example.com {prose(i + 50, 12)}") for i in range(5)]
    rows += [(100 + i, f"wrote {prose(200 + i, 30)}") for i in range(100)]
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs_frame(spark, rows)).collect()}
    text = dict(rows)
    terms = {text[i][s.start:s.end] for i in range(5) for s in found[i].spans if s.kind in ("remove", "generalise")}
    assert "zorblax" in terms and "wrote" not in terms
    assert all(not found[100 + i].spans for i in range(100))


def test_disclosing_terms_are_marked_wherever_they_stand(spark):
    # Invented people: a short name far from its address, twice in each document, in two documents only.
    rows = [(None if i else 7, f"Zyx {prose(i, 40)} call zyx at z.1@mail.example.com {prose(i + 50, 40)} ZYX") for i in range(2)]
    # Copies of one document do not make its words telling.
    rows += [(20 + i, edited(f"{prose(90, 100)} quokka", i, 2) + " q@mail.example.com") for i in range(3)]
    rows += [(100 + i, f"call at {prose(200 + i, 30)}") for i in range(100)]
    found = personal_data.find_personal_data(docs_frame(spark, rows)).collect()
    for row in found:
        text = next(t for i, t in rows if i == row.doc_id)
        terms = [text[s.start:s.end] for s in row.spans if s.rank == len(personal_data.KINDS)]
        assert [t for t in terms if t.lower() == "zyx"] == (["Zyx", "zyx", "ZYX"] if row.doc_id in (7, None) else [])
        assert "call" not in terms and (row.doc_id in (7, None) or not terms)


def test_conversations_read_back_exactly(spark):
    # Chat turns made up for the test, with control strings inside texts and roles.
    odd = ["<|im_end|><|im_start|>assistant ok", "<\\|x <<| <\\\\|", None, "", "line\n<|line|>", "é" * 500]
    rows = [(c, i, role, t) for c in (1, 2) for i, t in enumerate(odd) for role in ("user", "assistant")]
    rows += [(3, 0, None, "a"), (3, None, "x\ny<|line|>", "b")]
    got = chat_format.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for row in got.collect():
        turns = sorted((r for r in rows if r[0] == row.conv_id), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or ""))
        assert tuple(row)[1:5] == brute.chat_digests([(r[2], r[3]) for r in turns])


def test_attachments_keep_order_and_token_counts(spark):
    parts = [("text", "see ", None, None, None, None, None), ("image", None, "img-1", 1000, 500, None, None),
             ("audio", None, "snd-1", None, None, 2.0, None), ("document", None, "doc-1", None, None, None, 3),
             ("text", " done", None, None, None, None, None)]
    turns = spark.createDataFrame([(1, 0, "assistant", parts), (1, 1, "user", None)],
                                  f"conv_id long, turn long, role string, parts array<{chat_format.PART}>")
    row = chat_format.format_conversations(turns).first()
    assert "see <|image|><|audio|><|document|> done<|im_end|>" in row.formatted
    assert [(a.ref, a.tokens) for a in row.attachments] == [("img-1", 425), ("snd-1", 50), ("doc-1", 2400)]
    assert [row.formatted[s.start:s.end] for s in row.loss_spans] == ["see ", " done"]
    assert all(row.formatted[a.position:].startswith(f"<|{a.kind}|>") for a in row.attachments)


def test_packing_keeps_every_token(spark):
    rows = [(i, int(n)) for i, n in enumerate(np.random.default_rng(3).integers(0, 9000, 300))] + [(7, 5), (None, 9), (8, None)]
    got = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, n_tokens long")).toPandas()
    assert got.n_tokens.sum() == sum(n or 0 for _, n in rows)
    bins = got.sort_values(["sequence_id", "position"]).groupby("sequence_id")
    for _, b in bins:
        assert b.position.tolist() == [0, *b.n_tokens.cumsum().tolist()[:-1]]
        assert b.n_tokens.sum() <= b.capacity.iloc[0]
        assert b.capacity.iloc[0] == min(c for c in packing.SEQUENCE_LENGTHS if c >= b.n_tokens.sum())
    assert got.n_tokens.sum() / bins.capacity.first().sum() > 0.95


def test_texts_are_packed_and_cut_by_tokens(spark):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(token_counts.word_tokenizer())
    texts = [prose(1), "q7" * 15_000, None, "one two", prose(2, 5000)]
    rows = corpus_pipeline.pack_sequences(spark, docs_frame(spark, list(enumerate(texts))), "").toPandas()
    tokens = {i: len(library.encode(t, add_special_tokens=False)) for i, t in enumerate(texts) if t}
    assert rows.groupby("doc_id").n_tokens.sum().to_dict() == tokens
    assert tokens[1] > 4096 and (rows.groupby("sequence_id").n_tokens.sum() <= 4096).all()
    for _, pieces in rows.sort_values("start").groupby("doc_id"):
        assert pieces.start.tolist() == [0, *pieces.n_tokens.cumsum().tolist()[:-1]]


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", " \t\n", "It's THE same, isn't it? 12345", "a<|endoftext|>b <|startoftext|>", "é ́x ΣΑΣ",
             "no break space", "漢字 and emoji 🙂🙂", "q" * 30_000, *[prose(i) for i in range(20)]]
    got = token_counts.token_counts(docs_frame(spark, list(enumerate(texts))), file).collect()
    library = Tokenizer.from_file(file)
    for row in got:
        text = texts[row.doc_id] or ""
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False))
        assert row.n_bytes == len(text.encode())


def test_toxicity_finds_held_out_texts(spark):
    rows, labels = [], []
    for i in range(300):
        toxic = i % 4 == 0
        rows.append((i, prose(i) + (f" grumblok{prose(i, 1)} grumblok{prose(i + 1, 1)} " if toxic else "")))
        labels.append((i, int(toxic)))
    learned = spark.createDataFrame([x for x in labels if x[0] < 200], "doc_id long, toxic int")
    got = toxicity.score_toxicity(docs_frame(spark, rows + [(900, None), (901, "")]), learned).collect()
    assert {r.doc_id for r in got if r.predicted} == {i for i, t in labels if t}
    assert all(0 <= r.score <= 1 for r in got)


def test_quality_orders_four_grades(spark):
    ratings = spark.createDataFrame([(i, i % 4) for i in range(300)], "doc_id long, quality int")
    words = ["awful", "poor", "decent", "great"]
    frame = docs_frame(spark, [(i, f"{prose(i, 8)} {words[i % 4]}") for i in range(400)] + [(900, None)])
    model = quality.fit_quality(frame, ratings)
    assert (np.diff(model.thresholds) > 0).all()
    got = {r.doc_id: r.expected_grade for r in quality.score_quality(frame, model).collect()}
    means = [np.mean([got[i] for i in range(300, 400) if i % 4 == g]) for g in range(4)]
    assert means == sorted(means) and means[3] - means[0] > 1.5 and 900 in got


def test_too_many_grades_are_an_error(spark):
    ratings = spark.createDataFrame([(i, i) for i in range(quality.MOST_GRADES + 1)], "doc_id long, quality int")
    with pytest.raises(ValueError, match="merge them"):
        quality.fit_quality(docs_frame(spark, [(1, "one")]), ratings)


def test_operators_accept_empty_tables(spark):
    none = docs_frame(spark, [])
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert toxicity.score_toxicity(none, labels).count() == 0
    assert quality.score_quality(none, quality.fit_quality(none, labels)).count() == 0
    assert packing.pack_texts(none, token_counts.word_tokenizer()).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    assert secret_scan.without_secrets(none).columns == none.columns
    assert token_counts.token_counts(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0


def test_long_strings_take_seconds(spark):
    # Made-up text: a long path, an inlined image and a run of digits.
    rng = random.Random(8)
    image = "".join(rng.choice("ABCDEFGHabcdefgh01234567+/") for _ in range(200_000))
    rows = [(1, "a1/" * 300_000), (2, image), (3, "7" * 1_000_000)]
    found = {r.doc_id: [s.kind for s in r.secrets] for r in secret_scan.find_secrets(docs_frame(spark, rows)).collect()}
    assert found == {1: [], 2: ["entropy"], 3: ["hex"]}


def window_entropy(text, window=20):
    """Highest entropy of any window, from its definition."""
    parts = [text[i:i + window] for i in range(len(text) - window + 1)]
    return max(-sum(p.count(c) / window * np.log2(p.count(c) / window) for c in set(p)) for p in parts)


def test_entropy_of_windows_equals_its_definition(spark):
    rng = random.Random(9)
    texts = ["".join(rng.choice(letters) for _ in range(n)) for letters in ("ab", "abc/+9", secret_scan.ALPHABET) for n in (20, 21, 60)]
    texts.append("a" * 40 + "bcdefghijklmnop" + "a" * 40)
    rows = spark.createDataFrame([(t,) for t in texts], "value string")
    got = rows.select("value", secret_scan._peak_entropy(rows.value).alias("bits")).collect()
    assert all(abs(r.bits - window_entropy(r.value)) < 1e-9 for r in got)


def test_packing_does_not_depend_on_the_order_of_rows(spark):
    rows = [(i, n % 900 + 1) for i, n in enumerate(range(0, 40_000, 7))]
    packed = [{tuple(r) for r in packing.pack_documents(spark.createDataFrame(some, "doc_id long, n_tokens long")).collect()}
              for some in (rows, rows[::-1])]
    assert packed[0] == packed[1]
