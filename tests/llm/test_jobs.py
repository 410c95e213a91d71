"""Each job against a plain single-machine version over the same tables."""

import base64
import hashlib
import os
import re
import zlib
from collections import defaultdict

import duckdb
import numpy as np
import pytest
import tiktoken

from convspark.llm import byte_bpe, jobs


def rows(folder, sql):
    return duckdb.sql(sql.replace("@", f"{folder}/")).fetchall()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def texts(folder):
    return sorted(((i, t or "") for i, t in rows(folder, "select doc_id, text from '@documents.parquet'")),
                  key=str)


def got(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


@pytest.mark.parametrize("size", ["sf0.001", "odd", "sf0.1"])
def test_nearest_vectors_reach_the_recall(spark, data_root, size):
    folder = os.path.join(data_root, size)
    data = rows(folder, "select vec_id, embedding from '@embeddings.parquet'")
    good = {}
    for i, v in data:
        if i is not None and v and None not in v and np.isfinite(v).all() and np.any(v):
            good.setdefault(i, []).append(np.array(v, float))
    ids = np.array([i for i, vs in good.items() for _ in vs])
    unit = np.array([v / np.linalg.norm(v) for vs in good.values() for v in vs])
    found = defaultdict(list)
    for r in jobs.nearest_vectors(spark, folder).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score, r["rank"]))
    assert set(found) == {i for i in good if i % 50 == 0}
    hits = total = 0
    for q, near in found.items():
        assert [n[2] for n in near] == list(range(1, len(near) + 1))
        v = min(good[q], key=tuple)
        cosines = unit @ (v / np.linalg.norm(v))
        best = {}
        for i, s in zip(ids, cosines):
            if i != q:
                best[i] = max(best.get(i, -2), s)
        true = sorted(best, key=lambda i: (-best[i], i))[:5]
        assert all(abs(best[i] - s) < 1e-9 for i, s, _ in near)
        hits, total = hits + len({n[0] for n in near} & set(true)), total + len(true)
    assert hits >= 0.9 * total


def test_urls(spark, folder):
    def parts(url):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        return (m[1].lower(), m[2]) if m else ("", "")

    want = []
    for page, url in rows(folder, "select page_id, url from '@pages.parquet'"):
        host, path = parts(url)
        fits = [r for r in jobs.URL_RULES if path.startswith("/" + r.partition("/")[2])
                and ("." + host).endswith("." + r.partition("/")[0])]
        want.append((page, host, path, max(fits, key=len, default=None)))
    result = jobs.filter_urls(spark, folder)
    assert got(result, "page_id", "host", "path", "rule") == sorted(want, key=str)
    assert all(r.verdict == jobs.URL_RULES[r.rule] for r in result.collect() if r.rule)


def test_secrets(spark, folder, texts):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                        r"""([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    want = []
    for i, t in texts:
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(t) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 24]
        line = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(spans))
        want.append((i, *[sum(k == n for _, k, _ in spans) for n in range(3)],
                     hashlib.sha256(line.encode()).hexdigest()))
    assert got(jobs.scan_secrets(spark, folder), "doc_id", "n_assign", "n_access", "n_hex",
               "base_sha256") == sorted(want, key=str)


def test_shards(spark, folder, texts):
    result = jobs.shard_documents(spark, folder).collect()
    sizes, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in result:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        homes[r.text_crc32, r["size"]].add(r.shard)
    assert sorted(((r.doc_id, r["size"], r.text_crc32) for r in result), key=str) == sorted(
        ((i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts), key=str)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    groups = defaultdict(int)
    for _, t in texts:
        groups[t] += len(t.encode()) + 1
    mean = sum(groups.values()) / 8
    assert all(abs(sizes[k] - mean) <= max(groups.values()) + 0.01 * mean for k in range(8))


def test_archive(spark, folder):
    pages = [(i, (h or "").encode()) for i, h in
             rows(folder, "select page_id, html from '@pages.parquet'")]
    holder = {}
    for i, h in pages:
        holder[h] = max((x for x in (i, holder.get(h)) if x is not None), default=None)
    want = [(i, len(h), base64.b32encode(hashlib.sha1(h).digest()).decode(),
             *(("response", None) if i == holder[h] else ("revisit", holder[h]))) for i, h in pages]
    assert got(jobs.archive_pages(spark, folder), "page_id", "payload_bytes", "payload_digest",
               "record_type", "refers_to") == sorted(want, key=str)


def test_copies(spark, folder, texts):
    groups = defaultdict(list)
    for i, t in texts:
        groups[t].append(i)
    keep = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    want = [(i, keep[t], len(groups[t]), i == keep[t], hashlib.sha256(t.encode()).hexdigest())
            for i, t in texts]
    assert got(jobs.find_copies(spark, folder), "doc_id", "keep_id", "group_size", "kept",
               "text_sha256") == sorted(want, key=str)


def test_tokens(spark, folder, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE)
    with open(path) as f:
        ranks = {t: i for i, t in enumerate(byte_bpe.read_ranks(f.read()))}
    known = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks,
                              special_tokens={})
    want = []
    for i, t in texts:
        ids = known.encode_ordinary(t)
        want.append((i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                     hashlib.sha256(t.encode()).hexdigest()))
    assert got(jobs.tokenize_documents(spark, folder), "doc_id", "n_tokens", "ids_sha256",
               "decoded_sha256") == sorted(want, key=str)
