"""Vector codes, SimHash groups and fill-in-the-middle texts against plain versions of each."""

import hashlib
import itertools
import re

import numpy as np
import pytest
import xxhash

from estatelab.llm import fill_in_middle, fingerprints, near_neighbor_tree, vector_codes

UNIT = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"


def plain_codebooks(vectors, rounds):
    parts = np.array(vectors).reshape(len(vectors), 8, -1)
    books = parts[:16].transpose(1, 0, 2).copy()

    def assign(p):
        distances = ((parts[:, p, None] - books[p][None]) ** 2).sum(-1)
        return distances.argmin(1), distances.min(1)

    for _ in range(rounds):
        for p in range(8):
            nearest, _ = assign(p)
            for k in set(nearest):
                books[p, k] = parts[nearest == k, p].sum(0) // (nearest == k).sum()
    found = [assign(p) for p in range(8)]
    return books, np.stack([x for x, _ in found], 1), sum(x for _, x in found)


def test_tree_finds_the_nearest_entry_and_the_lower_one_on_ties():
    rng = np.random.default_rng(1)
    for size, spread in itertools.product((1, 2, 5, 16, 60), (1, 3, 5000)):
        entries = rng.integers(-spread, spread + 1, (size, 3))
        queries = rng.integers(-spread, spread + 1, (300, 3))
        distances = ((queries[:, None] - entries[None]) ** 2).sum(-1)
        nearest, error = near_neighbor_tree.nearest_entries(near_neighbor_tree.build(entries), entries, queries)
        assert (nearest == distances.argmin(1)).all()
        assert (error == distances.min(1)).all()


def test_vector_codes_equal_plain_training(spark):
    rng = np.random.default_rng(2)
    whole = rng.integers(-9, 10, (300, 16))
    whole[40:90] = whole[3]
    rows = [(i, [float(x) / 4096 for x in v], "kept", 7) for i, v in enumerate(whole)]
    odd = [None, [None] * 16, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [], [1.0] * 8, [1e30] * 16]
    rows += [(-i, v, "odd", 7) for i, v in enumerate(odd, 1) if v is None or len(v) != 8] + [(900, odd[5], "odd", 7)]
    vectors = spark.createDataFrame(rows, "id long, v array<float>, code string, error int").repartition(5)
    books = vector_codes.train_codebooks(vectors, "id", "v", rounds=3)
    coded = vector_codes.encode_vectors(vectors, books, "v")
    got = {r.id: (list(r.code), r.error) for r in coded.collect()}
    want_books, codes, errors = plain_codebooks(whole, 3)
    assert (books == want_books).all()
    assert got == {i: (codes[i].tolist(), errors[i]) for i in range(len(whole))}
    for row in vector_codes.decode_vectors(coded, books).where("id < 20").collect():
        entries = np.concatenate([books[p, k] for p, k in enumerate(row.code)])
        assert row.approximation == (entries / 4096).tolist()
        assert ((entries - whole[row.id]) ** 2).sum() == row.error


def test_vector_codes_of_few_and_of_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.5] * 8), (None, [0.25] * 8)], "id long, v array<double>")
    books = vector_codes.train_codebooks(few, "id", "v")
    assert books.tolist() == [[[2048], [1024]]] * 8
    assert {r.error for r in vector_codes.encode_vectors(few, books, "v").collect()} == {0}
    none = few.where("id > 5")
    books = vector_codes.train_codebooks(none, "id", "v")
    assert vector_codes.encode_vectors(none, books, "v").count() == 0
    assert vector_codes.encode_vectors(few, books, "v").count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_of_odd_and_long_texts(monkeypatch):
    monkeypatch.setattr(fingerprints, "PIECE_BYTES", 50)
    long = " ".join(f"Wort{i % 37}é\t" for i in range(900))
    for text in ("", " \n ", "One", "Two words", "A b C", "ÄÖ a b c d e", "x" * 200 + " y z " + "w" * 90, long):
        assert fingerprints.fingerprint_of(text.encode()) % (1 << 64) == plain_fingerprint(text)


def plain_groups(values):
    group = list(range(len(values)))
    pairs = [(i, j) for i, j in itertools.combinations(range(len(values)), 2) if (values[i] ^ values[j]).bit_count() <= 2]
    for _ in values:
        for i, j in pairs:
            group[i] = group[j] = min(group[i], group[j])
    return group


def test_links_join_exactly_what_two_bits_join(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "TILE", 4)
    rng = np.random.default_rng(3)
    values = {0, 1, (1 << 64) - 1, 1 << 63}
    for start in rng.integers(0, 1 << 63, 12).tolist():
        for _ in range(12):
            values.add(start)
            for bit in rng.integers(0, 64, rng.integers(1, 4)).tolist():
                start ^= 1 << bit
    values = sorted(values)
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = fingerprints.similar_fingerprints(spark.createDataFrame(signed, "fingerprint long")).collect()
    at = {v: i for i, (v,) in enumerate(signed)}
    group = list(range(len(values)))
    for _ in values:
        for a, b in links:
            group[at[a]] = group[at[b]] = min(group[at[a]], group[at[b]])
    assert group == plain_groups(values)


def test_fingerprint_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = [f"w{i}" for i in rng.integers(0, 500, 400)]
    texts = [None, "", "\t", "same words here", "Same WORDS here"]
    for i in range(60):
        words = list(base)
        words[int(rng.integers(0, 400))] = f"new{i}"
        texts.append(" ".join(words[: 400 - i % 3]))
    rows = [(i + 10, t, "x", -1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component int").repartition(7)
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in fingerprints.fingerprint_groups(docs).collect()}
    values = [plain_fingerprint(t) for t in texts]
    groups = plain_groups(values)
    assert len(set(groups)) < len(texts) - 10
    assert got == {i + 10: (v, g + 10) for i, (v, g) in enumerate(zip(values, groups, strict=True))}
    assert fingerprints.fingerprint_groups(docs.where("doc_id < 0")).count() == 0


@pytest.fixture()
def odd_texts():
    return [
        None, "", " ", "word", " word\n", "a b c d e f", "é ü ß \U0001f600 x ", "holds <P> itself", "ends with <P", "<<S <M P>",
        "long text " * 30_000, *[f"text number {i}\nwith  two lines " for i in range(150)],
    ]


def test_fill_in_middle_equals_plain_cuts(spark, odd_texts):
    rows = [(i, t, "own") for i, t in enumerate(odd_texts)]
    docs = spark.createDataFrame([*rows, (None, "no id here", "own")], "doc_id long, text string, form string")
    made = fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(docs, percent=80, suffix_first_percent=50))
    seen = set()
    for row in made.collect():
        text = row.text or ""
        units = re.findall(UNIT, text)
        digest = hashlib.sha256(f"42:{'' if row.doc_id is None else row.doc_id}".encode()).hexdigest()
        h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
        low, high = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
        plain = not text or h[2] % 100 >= 80 or re.search("<[PSM]>", text)
        form = "plain" if plain else "spm" if h[3] % 100 < 50 else "psm"
        wanted = {
            "plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}",
        }[form]
        lengths = (None, None) if plain else (len(prefix), len(middle))
        assert (row.n_units, row.form, row.prefix_chars, row.middle_chars, row.fim_text) == (len(units), form, *lengths, wanted)
        assert row.restored_text == text
        seen.add(form)
    assert seen == {"plain", "psm", "spm"}


def test_fill_in_middle_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(empty)).count() == 0
