"""Small made-up texts with odd rows, against plain versions of what the operators compute."""

import base64
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelstar.llm import bpe_codec, decontamination, line_dedup, ngram_join, quality, token_files
from reelstar.llm.components import connected_components

SCHEMA = "doc_id long, text string, item_id string, component_id int"


def prose(seed, words, vocabulary=400):
    """Made-up words, so that texts only share what the test copies."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ka", "lo", "mi", "ru", "te", "vo"]) for _ in range(3)) + str(draw.randrange(vocabulary))
                    for _ in range(words))


def table(spark, texts):
    """Documents with a null, an empty and a repeated text, and extra columns whose names the operators also use."""
    rows = [*texts, None, "", "  \n ", texts[0]]
    return spark.createDataFrame([(i * 10, text, "x", None) for i, text in enumerate(rows)], SCHEMA), rows


def ascii_lower(text):
    return re.sub("[A-Z]", lambda c: c[0].lower(), text or "")


def test_codec_round_trip(spark):
    docs, texts = table(spark, ["Plain text, it's 1.5 m.", "a  b\t\n\n c ", "日本語 🙂 é", "<|endoftext|>", "x" * 3000, prose(1, 900)])
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe_codec.RANK_FILE)
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    whole = tiktoken.Encoding("t", pat_str=bpe_codec.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = {r["doc_id"]: r for r in bpe_codec.digests(docs, path).collect()}
    for i, text in enumerate(texts):
        ids = whole.encode_ordinary(text or "")
        row = rows[i * 10]
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert bpe_codec.digests(docs.limit(0), path).count() == 0


@pytest.mark.parametrize("text", ["a b  c   d e", "   ", "word " * 50, "nospaces" * 40, "x \n y\n \nz " * 20, " lead", "a  b c"])
def test_long_texts_are_cut_where_pieces_begin(text):
    pattern = __import__("regex").compile(bpe_codec.SPLIT_PATTERN)
    parts = list(bpe_codec.safe_parts(text, 7))
    assert "".join(parts) == text
    assert [piece for part in parts for piece in pattern.findall(part)] == pattern.findall(text)


def test_token_files_read_back(spark, scratch_dir):
    docs, texts = table(spark, ["One, two. Three", " a\n b  c", "é. x", prose(2, 300), "<|endoftext|>"])
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    folder = f"file://{scratch_dir}/tokens"
    manifest = token_files.write(docs.repartition(3), path, folder)
    rows = token_files.read(spark, folder, manifest).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    start = 0
    assert [r["doc_id"] for r in rows] == [i * 10 for i in range(len(texts))]
    for row, text in zip(rows, texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.write(docs.limit(0), path, folder) == []
    assert token_files.read(spark, folder, []).count() == 0


def test_benchmark_passages(spark):
    items = [prose(3, 40), prose(4, 13), "Tiny item here", "one", None, "", prose(3, 40)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    cut = items[0].split()
    docs, texts = table(spark, [f"{prose(5, 30)} {' '.join(cut[5:18])} end", f"{prose(6, 30)} {' '.join(cut[5:17])}", items[1].upper(),
                                f"{prose(7, 400)}; tiny ITEM, here!", "one", prose(8, 50), " ".join(cut[:30] + cut[:30])])
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    rows = {r["doc_id"]: r for r in decontamination.find_passages(docs, benchmark).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        doc, hit, found = words.findall(ascii_lower(text)), set(), set()
        for item, known in enumerate(items):
            known = words.findall(ascii_lower(known))
            size = min(13, len(known))
            windows = {tuple(known[k:k + size]) for k in range(len(known) - size + 1)} if size else set()
            for k in range(len(doc) - size + 1):
                if tuple(doc[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    found.add(str(item))
        row = rows[i * 10]
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (len(doc), len(hit), sorted(found))
        assert row["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(doc))
    assert decontamination.clean_documents(docs, benchmark).columns == docs.columns
    assert decontamination.find_passages(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_similar_documents_match_all_pairs(spark):
    texts = []
    for group in range(6):  # near copies with more and more words replaced
        base = prose(group, 120).split()
        for copy in range(12):
            words = list(base)
            for place in random.Random(copy).sample(range(120), copy // 2):
                words[place] = f"new{copy}x{place}"
            texts.append(" ".join(words))
    docs, texts = table(spark, [*texts, "a b c", "A b  c", "a b", "b a"])
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        sets.append({tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.group_similar(docs).collect()}
    assert rows == {i * 10: (len(sets[i]), group[i] * 10) for i in range(len(texts))}
    assert ngram_join.group_similar(docs.limit(0)).count() == 0


def test_only_similar_long_texts_are_compared_whole(spark, monkeypatch):
    base = prose(71, 2200).split()
    texts = [base[:2000], base[:2200], base[280:2000] + prose(72, 280).split()]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    compared, compare = set(), ngram_join._similar

    def watched(pairs, *rest):
        compared.update(tuple(sorted(pair)) for pair in pairs.collect())
        return compare(pairs, *rest)

    monkeypatch.setattr(ngram_join, "_similar", watched)
    assert {r["doc_id"]: r["component_id"] for r in ngram_join.group_similar(docs).collect()} == {0: 0, 1: 0, 2: 2}
    assert compared == {(0, 1)}


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2)]
    rows = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert rows == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_repeated_lines_go_once(spark):
    line, other = prose(11, 40), prose(12, 40)
    near = line.replace(line.split()[20], "changed")
    docs, texts = table(spark, [f"{line}\nShort line.\n***", f"short LINE\n{other}\n***", f"{near}\n{prose(13, 20)}", line.upper()])
    docs = docs.withColumn("removed", F.lit(1)).withColumn("cut", F.lit(2))
    rows = {r["doc_id"]: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert rows[0]["text"] == texts[0] and rows[0]["n_removed"] == 0 and (rows[0]["removed"], rows[0]["cut"]) == (1, 2)
    assert rows[10]["text"] == f"{other}\n***"
    assert rows[20]["text"] == prose(13, 20)
    assert rows[30]["text"] == "" and rows[30]["n_removed"] == 1
    assert rows[40]["text"] is None and rows[50]["text"] == "" and rows[60]["text"] == "  \n "
    assert rows[70]["text"] == "***"
    assert {r["doc_id"] for r in line_dedup.with_own_lines(docs).collect()} == {0, 10, 20, 40, 50, 60, 70}
    assert line_dedup.remove_repeated_lines(docs.limit(0)).count() == 0


def test_lines_that_meet_by_chance_are_not_compared(spark):
    far = (1 << 40) - 1
    blocks = {1: [0, far], 2: [0, 7], 3: [0, far, far + 7], 4: [5], 5: [0, far, far << 20, 1]}
    posts = spark.createDataFrame([(block * 10 + i, simhash, block) for block, hashes in blocks.items()
                                   for i, simhash in enumerate(hashes)], "line_key long, simhash long, block int")
    assert {r["line_key"] for r in line_dedup._meeting(posts).collect()} == {20, 21, 30, 32, 50, 52, 53}


def test_lines_are_brought_into_their_normal_form_once(spark):
    docs = table(spark, ["One line.\n***\nAnother line."])[0].selectExpr("doc_id", "text", "xxhash64(text) AS version")
    lines = line_dedup._with_simhash(line_dedup._lines(docs))
    assert lines._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") == 1
    assert {r["at"] for r in lines.collect()} == {0, 2}


def test_quality_is_learned_from_good_texts_only(spark, small_dir):
    # Made-up junk: shouting and repeated words.
    good = [prose(i, 60 + i % 40, 9) + "." for i in range(400)]
    junk = [(f"BUY{i} NOW!! " * 30) if i % 2 else "spam " * (40 + i % 9) for i in range(100)]
    texts = good + junk + [None, ""]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 400)) for i in range(0, 500, 2)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    rows = {r["doc_id"]: r["predicted"] for r in quality.score(docs, model).collect()}
    right = np.mean([rows[i] == int(i < 400) for i in range(500)])
    assert len(rows) == len(texts) and right > 0.95
    kept = quality.good_documents(docs, model)
    assert {r["doc_id"] for r in kept.collect()} == {i for i, label in rows.items() if label}
    assert quality.features(pa.array([None, "", " "])).shape == (3, quality.FEATURES)
