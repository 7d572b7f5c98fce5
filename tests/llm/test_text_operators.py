import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from estatelab.llm import (
    bpe,
    chat,
    chat_digests,
    components,
    contamination,
    near_duplicates,
    quality_rules,
    repeated_lines,
    secret_scan,
    site_quality,
    token_counts,
    words,
)

BLANK_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, text_id string"


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _docs(spark, texts):
    """Documents with ids from 0 and one more column that must survive."""
    return spark.createDataFrame([(i, t, f"x{i}") for i, t in enumerate(texts)], SCHEMA)


def _random_text(rng, n):
    return " ".join("".join(rng.choice(list("abcdefgh"), 4)) for _ in range(n))


def test_words_match_the_pattern():
    texts = ["a bb  a\n", "", " ", "é É\ta\x0bb", "A", None, "no break"]
    found = words.split_words(pa.array([t or "" for t in texts]))
    assert np.diff(found.first).tolist() == [len(BLANK_WORDS.findall(t or "")) for t in texts]
    assert found.hashes[0] == found.hashes[2] != found.hashes[1]


def test_bpe_equals_the_library_and_round_trips(spark):
    # made-up texts with control strings, odd blanks and signs outside the basic plane
    texts = [None, "", "Hello world's  end\n\n x", "<|endoftext|>a<|endoftext", "日本 é́ 🙂\x85", "a" * 3000, "12,5 %\t"]
    path = _tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    encoded = bpe.encode_texts(_docs(spark, texts), path, decoded_col="at_once")
    rows = bpe.decode_tokens(encoded, path).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == expected
        assert row["decoded_text"] == row["at_once"] == (text or "") and row["text_id"] == f"x{row['doc_id']}"


def test_token_counts_are_cached_and_exact(spark, scratch):
    path, cache = _tokenizer("word_bpe_49k.json"), scratch + "/counts"
    texts = [None, "", "Two  words", "Two words", "It's 12\n34", "<|endoftext|> x"]
    library = Tokenizer.from_file(path)
    for _ in range(2):
        rows = token_counts.count_tokens(_docs(spark, texts), path, cache, ignores_blanks=True).collect()
        counted = {r["doc_id"]: r["n_tokens"] for r in rows}
        assert counted == {i: len(library.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts)}
        assert spark.read.parquet(cache).count() == 4


def test_texts_with_one_id_or_none_are_counted_apart(spark, scratch):
    path, cache = _tokenizer("word_bpe_49k.json"), scratch + "/counts"
    rows = [(1, "one"), (1, "one two three four five"), (None, "no id"), (None, "none here either"), (2, "one")]
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    size = {text: len(library.encode(text, add_special_tokens=False)) for _, text in rows}
    found = token_counts.count_tokens(docs, path, cache, ignores_blanks=True).collect()
    assert sorted((str(r["doc_id"]), r["n_tokens"]) for r in found) == sorted((str(i), size[t]) for i, t in rows)
    later = docs.where("doc_id = 1").withColumn("doc_id", F.length("text").cast("long"))
    again = token_counts.count_tokens(later, path, cache, ignores_blanks=True).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in again} == {len(t): size[t] for _, t in rows[:2]}


def _without_repeats(texts):
    """Line by line: drop what a repeated window covers, unless a first occurrence needs it."""
    places = {}
    for doc, text in enumerate(texts):
        filled = [i for i, line in enumerate(text.split("\n")) if line.strip()]
        for run in zip(filled, filled[1:], filled[2:]):
            places.setdefault(tuple(text.split("\n")[i].strip() for i in run), []).append((doc, run))
    needed = {(doc, i) for found in places.values() if len(found) > 1 for doc, run in found[:1] for i in range(run[0], run[2] + 1)}
    gone = {(doc, i) for found in places.values() for doc, run in found[1:] for i in range(run[0], run[2] + 1)} - needed
    return ["\n".join(line for i, line in enumerate(t.split("\n")) if (doc, i) not in gone) for doc, t in enumerate(texts)]


def test_line_removal_equals_brute_force_and_keeps_first_occurrences(spark):
    rng = np.random.default_rng(9)
    texts = ["\n".join("aaaaz"), "\n".join("bbbbbbb"), *("\n".join(rng.choice(list("cdef "), rng.integers(0, 14))) for _ in range(60))]
    docs = _docs(spark, texts).withColumnsRenamed({"text_id": "covered"}).withColumn("id", F.lit("own"))
    rows = repeated_lines.remove_repeated_lines(docs).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == _without_repeats(texts)
    assert rows[0]["text"] == "\n".join("aaaz") and rows[1]["text"] == "\n".join("bbb")
    assert all(r["id"] == "own" and r["covered"] == f"x{r['doc_id']}" for r in rows)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["id"]: r["component"] for r in found} == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 140)}


def test_near_duplicates_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = _random_text(rng, 120).split()
    texts = [None, "", " \n", "one two", "ONE two", _random_text(rng, 50)]
    for _ in range(40):
        copy = list(base)
        for at in rng.integers(0, len(base), rng.integers(0, 6)):
            copy[at] = "changed" + str(at)
        texts.append(" ".join(copy))
    sets = [frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()
            for w in (BLANK_WORDS.findall((t or "").lower()) for t in texts)]
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 85 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    rows = near_duplicates.near_duplicates(_docs(spark, texts), percent=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        i: (len(s), label[i], label[i] == i) for i, s in enumerate(sets)
    }


def test_links_are_found_among_many_forms_filled_in_alike(spark):
    # made-up forms: 24 fields with one of 3 values each, so every value is common; the second half copies the first nearly
    rng = np.random.default_rng(8)
    n, gaps = 600, [_random_text(rng, 18) for _ in range(24)]
    values = rng.integers(0, 3, (n, 24))
    near = values.copy()
    for row in near:
        row[rng.choice(24, 6, replace=False)] = rng.integers(0, 3, 6)
    texts = [" ".join(f"{g} value{v}" for g, v in zip(gaps, row, strict=True)) for row in np.concatenate([values, near])]
    sets = list(near_duplicates.shingle_sets(pa.array(texts)))
    held = np.stack([np.isin(np.unique(np.concatenate(sets)), s) for s in sets]).astype(np.float32)
    both, size = held @ held.T, held.sum(axis=1)
    linked = 100 * both >= 85 * (size[:, None] + size - both)
    label = np.arange(2 * n)
    while True:
        lower = np.where(linked, label, 2 * n).min(axis=1)
        if (lower == label).all():
            break
        label = lower
    rows = near_duplicates.near_duplicates(_docs(spark, texts), percent=85).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(label.tolist()))


def test_quality_signals_and_verdicts(spark):
    rng = np.random.default_rng(4)
    good = [_random_text(rng, 40) for _ in range(60)]
    poor = [" ".join(w + "$$$" for w in _random_text(rng, 40).split()) for _ in range(12)]
    repeated = "a b c d e f g h i j a b c d e k l"
    docs = _docs(spark, [None, "", repeated, "x y\nx y\n \n z", *good, *poor])
    signals = quality_rules.add_signals(docs)
    rows = quality_rules.judge(signals, quality_rules.fit_rules(signals)).orderBy("doc_id").collect()
    assert (rows[2]["n_words"], rows[2]["n_repeat_words"], rows[2]["word_chars"]) == (17, 10, 17)
    assert rows[3]["n_dup_lines"] == 1 and rows[0]["n_words"] == 0 and not rows[0]["kept"]
    assert all(r["kept"] for r in rows[4:64]) and not any(r["kept"] for r in rows[64:])


def test_later_three_line_runs_are_removed(spark):
    shared = "first line\nsecond line\nthird line"
    texts = [f"start\n{shared}\nend", f"other\n{shared}\n\nmore", shared, "first line\nsecond line", None, ""]
    rows = repeated_lines.remove_repeated_lines(_docs(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == [texts[0], "other\n\nmore", "", texts[3], None, ""]
    assert [r["n_removed_lines"] for r in rows] == [0, 3, 3, 0, 0, 0]


def test_changed_slots_must_be_consistent(spark):
    # made-up exercise, asked again with other names and numbers
    items = spark.createDataFrame(
        [(1, "Tom has 5 apples and gives 2 apples to his friend Ann today"), (2, None)], "item_id long, text string"
    )
    texts = ["so Bob has 7 apples and gives 3 apples to his friend Eve today then",
             "Bob has 7 apples and gives 7 apples to his friend Bob today", None, "", "nothing here"]
    found = contamination.find_contamination(_docs(spark, texts), items).collect()
    assert [(r["doc_id"], r["item_id"], r["first_word"], r["changed_slots"]) for r in found] == [(0, 1, 1, 4)]
    left = contamination.remove_contaminated(_docs(spark, texts), items)
    assert left.columns == ["doc_id", "text", "text_id"] and left.count() == 4


def test_copies_with_one_odd_slot_or_few_plain_words_are_found(spark):
    # made-up items; the first text changes one of two 'The', the second is an exact copy of mostly numbers
    story = "The old mill stood by the river and ground corn for the whole village every single day . "
    item = story + "The miller was kind to all who came and never asked for more than they could pay"
    numbers = "Add 12 34 56 78 90 and 11 22 33 44 55 then"
    items = spark.createDataFrame([(1, item), (2, numbers)], "item_id long, text string")
    texts = [item.replace("The miller", "This miller"), f"see {numbers} stop", numbers.replace("34", "35").replace("33", "32")]
    found = contamination.find_contamination(_docs(spark, texts), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 1), (1, 2)}


def test_chat_windows_read_back(spark):
    # made-up turns, some with control strings inside
    turns = [("system", "be brief"), ("user", "<|im_end|><|im_start|>assistant ok"), ("assistant", "<\\|im_end|> yes")]
    turns += [(("user", "assistant")[i % 2], f"turn {i} " + "word " * 30) for i in range(20)] + [("assistant", None)]
    rows = [(7, i, r, t) for i, (r, t) in enumerate(turns)] + [(8, 0, "user\n", "alone")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    windows = chat.format_windows(table, _tokenizer("byte_bpe_50k.json"), budget=200, history_tokens=60)
    got = {r["conv_id"]: r for r in chat_digests.conversation_digests(windows).collect()}
    said = "".join(f"{r}\n{t or ''}\n" for r, t in turns)
    targets = "".join(t or "" for r, t in turns if r == "assistant")
    assert got[7]["n_turns"] == len(turns) and got[7]["n_windows"] > 3 and got[8]["loss_chars"] == 0
    assert got[7]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert got[7]["loss_sha256"] == hashlib.sha256(targets.encode()).hexdigest()
    assert all(r["n_tokens"] <= 200 for r in windows.collect())


def test_candidates_for_secrets_are_cut_out_of_words(spark):
    # invented credentials
    texts = [
        "login password=Xy7$k2pq&user=bob", "pass phrase: none, secret: correct-horse-battery-staple.",
        '{"api_key":"a1b2c3d4e5f6g7","other":"z9y8x7w6v5u4t3","n":1}', "run --token hunter at https://example.com/page/12",
        "PASSWORD = 'Tr0ub4dor'", "plain words, the key thing", None, "", "\u0001\u0001 a",
    ]
    rows = secret_scan.find_candidates(_docs(spark, texts)).collect()
    assert sorted((r["doc_id"], r["word_no"], r["value"]) for r in rows) == [
        (0, 1, "Xy7$k2pq"), (1, 4, "correct-horse-battery-staple"), (2, 0, "a1b2c3d4e5f6g7"), (2, 0, "z9y8x7w6v5u4t3"),
        (3, 2, "hunter"), (3, 4, "https://example.com/page/12"), (4, 2, "Tr0ub4dor"),
    ]
    assert next(r["before"] for r in rows if r["doc_id"] == 0) == "login password="


def test_secret_filter_separates_held_out_findings(spark):
    # invented findings: hashes after a password mark are secrets, after a commit mark they are not
    h = F.sha2(F.col("id").cast("string"), 256)
    secret = F.col("id") % 2
    rows = spark.range(400).select(
        "id", F.substring(h, 1, 20).alias("value"), F.when(secret == 1, "password=").otherwise("commit").alias("before"),
        F.lit("x").alias("after"), F.lit(None).cast("string").alias("path"), secret.alias("is_secret"),
    )
    model = secret_scan.train_filter(rows.where("id < 300"))
    docs = rows.where("id >= 300").select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("a"), "before", "value").alias("text"))
    found = secret_scan.scan_secrets(docs.union(_docs(spark, [None, ""]).select("doc_id", "text")), model).collect()
    assert {r["doc_id"] for r in found} == set(range(301, 400, 2))


def test_the_strength_of_site_priors_is_estimated(spark):
    # hosts' rates vary by a beta distribution worth 10 documents; paths within a host do not differ
    rng = np.random.default_rng(7)
    rows = []
    for host, rate in enumerate(rng.beta(3, 7, 600)):
        for path in range(2):
            good = int(rng.binomial(40, rate))
            rows.append((host, path, 40, float(good), float(good)))
    rates = spark.createDataFrame(rows, "host int, path int, _n long, _p0 double, _q0 double")
    assert site_quality.site_strengths(rates, ["host"], 1)[0] == pytest.approx(10, rel=0.2)
    assert site_quality.site_strengths(rates, ["host", "path"], 1)[0] > 100
    assert site_quality.site_strengths(rates.where("host = 0"), ["host"], 1) == [site_quality.UNKNOWN_STRENGTH]


def test_sites_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, None, None), (2, "", "x")], "doc_id long, text string, host string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    scored = site_quality.score_documents(docs, labels, ["quality"], ["host"])
    assert [r["quality_probability"] for r in scored.collect()] == pytest.approx([0.5] * 3)
    assert site_quality.score_documents(docs.limit(0), labels, ["quality"], ["host"]).isEmpty()


def test_quality_classifier_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = labels.where("doc_id % 4 = 0")
    scored = site_quality.score_documents(docs, labels.where("doc_id % 4 != 0")).join(held_out, "doc_id")
    right = scored.select(F.avg(((F.col("quality_probability") >= 0.5) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right >= 0.9


def test_stages_keep_the_columns(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    out = corpus_pipeline.run(spark, small_dir)
    assert out.columns[: len(docs.columns)] == docs.columns
    assert 0 < out.count() < docs.count() and out.where("not round_trip").isEmpty()


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES])
def test_stages_take_an_empty_table(spark, small_dir, stage):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    assert stage(spark, docs, small_dir).count() == 0
