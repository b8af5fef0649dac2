"""Every ready-made corpus job, column by column, against a plain computation over whole tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest
import xxhash
import zlib
from tokenizers import Tokenizer

import corpus_pipeline
from clickledger.llm import jobs
from tests.llm.test_corpus_operators import first_occurrence_removal

ASCII = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def read(spark, tables, name):
    """Distinct rows as dictionaries, text always present."""
    return [{**r.asDict(), "text": r.asDict().get("text") or ""} for r in spark.read.parquet(f"{tables}/{name}.parquet").collect()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return str(data_dir / request.param)


@pytest.fixture(scope="module")
def docs(spark, tables):
    return read(spark, tables, "documents")


def test_languages(spark, tables, docs):
    found = {r.doc_id: r for r in jobs.document_languages(spark, tables).collect()}
    languages = {d["lang"] for d in docs} - {None}
    assert found.keys() == {d["doc_id"] for d in docs}
    for doc in docs:
        row = found[doc["doc_id"]]
        assert row.held_out == (zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1) and 0 <= row.score <= 1
        assert row.lang_pred in (languages if any(map(str.isalpha, doc["text"])) else {"und"})
    told = [found[d["doc_id"]].lang_pred == d["lang"] for d in docs if d["lang"] and d["text"] and found[d["doc_id"]].held_out]
    assert sum(told) > 0.95 * len(told)


def test_duplicates(spark, tables, docs):
    groups = defaultdict(list)
    for doc in docs:
        groups[doc["text"].translate(ASCII)].append(doc["doc_id"])
    want = {(i, max(ids), len(ids), i == max(ids), sha256(text)) for text, ids in groups.items() for i in ids}
    assert {tuple(r) for r in jobs.duplicate_documents(spark, tables).collect()} == want


def test_repeated_passages(spark, tables, docs):
    kept = first_occurrence_removal([(d["doc_id"], d["text"]) for d in docs])
    found = jobs.repeated_passage_removal(spark, tables).collect()
    sizes = {d["doc_id"]: len(d["text"].encode()) for d in docs}
    assert {(r.doc_id, r.n_bytes, r.n_removed, r.kept_sha256) for r in found} == {
        (i, sizes[i], sizes[i] - len(text), sha256(text)) for i, text in kept.items()}
    assert all((r.n_spans > 0) == (r.n_removed > 0) and r.n_removed >= 50 * (r.n_spans > 0) for r in found)


def test_tokens(spark, tables, docs):
    library = Tokenizer.from_file(jobs.tokenizer_path())
    library.no_truncation()
    library.no_padding()
    ids = [e.ids for e in library.encode_batch([d["text"] for d in docs], add_special_tokens=False)]
    want = {(d["doc_id"], len(i), sha256(np.array(i, "<u4").tobytes()), sha256(library.decode(i, skip_special_tokens=False)))
            for d, i in zip(docs, ids)}
    assert {tuple(r) for r in jobs.token_counts(spark, tables).collect()} == want


def test_archived_pages(spark, tables):
    pages = [(p["page_id"], (p["html"] or "").encode()) for p in read(spark, tables, "pages")]
    largest = {}
    for page_id, html in sorted(pages):
        largest[html] = page_id
    want = {(i, len(html), hashlib.sha1(html).hexdigest(), *(("revisit", largest[html]) if len(html) >= 1000 and largest[html] != i
                                                            else ("response", None))) for i, html in pages}
    assert {tuple(r) for r in jobs.archived_pages(spark, tables).collect()} == want


def test_url_rules(spark, tables):
    found = {r.page_id: r for r in jobs.url_verdicts(spark, tables).collect()}
    for page in read(spark, tables, "pages"):
        _, mark, rest = (page["url"] or "").partition("://")
        host = re.split(r"[/?#]", rest)[0].translate(ASCII) if mark else ""
        path = re.split(r"[?#]", rest[len(host):])[0] if mark else ""
        fitting = [(len(rule), rule, verdict) for verdict, rule in jobs.URL_RULES
                   if f".{host}".endswith("." + rule.partition("/")[0]) and path.startswith("/" + rule.partition("/")[2])]
        row, best = found[page["page_id"]], max(fitting, default=(0, None, None))
        assert (row.host, row.path, row.rule) == (host, path, best[1])
        assert row.verdict == best[2] if best[1] else row.verdict in ("allow", "block")


def plain_fingerprint(text):
    words = WORD.findall(text.translate(ASCII))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, tables, docs):
    prints = {d["doc_id"]: plain_fingerprint(d["text"]) for d in docs}
    ids = np.array(sorted(prints))
    values = np.array([prints[i] for i in ids.tolist()], np.uint64)
    near, component = np.bitwise_count(values[:, None] ^ values[None, :]) <= 3, ids.copy()
    while True:
        smallest = np.where(near, component, ids.max() + 1).min(axis=1)
        if (smallest == component).all():
            break
        component = smallest
    want = {(i, f"{prints[i]:016x}", c) for i, c in zip(ids.tolist(), component.tolist())}
    assert {tuple(r) for r in jobs.near_duplicate_documents(spark, tables).collect()} == want


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + place % 2), 10)) for place, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data(spark, tables, docs):
    def digits(text):
        return re.sub(r"[^0-9]", "", text)

    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) <= 255),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)]
    found = {r.doc_id: r for r in jobs.personal_data_spans(spark, tables).collect()}
    assert found.keys() == {d["doc_id"] for d in docs}
    for doc in docs:
        spans = [(kind, m.start(), m.end()) for kind, pattern, right in rules for m in re.finditer(pattern, doc["text"]) if right(m[0])]
        row, listed = found[doc["doc_id"]], [f"{k}:{a}:{b}" for k, a, b in spans]
        count = Counter(k for k, _, _ in spans)
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(count[k] for k, *_ in rules)
        assert row.base_sha256 == sha256(",".join(listed)) and set(listed) <= set(row.spans.split(",")) | {""}


def test_source_mix(spark, tables, docs):
    size = {d["doc_id"]: len(WORD.findall(d["text"])) for d in docs}
    total = Counter()
    for doc in docs:
        total[doc["source"]] += size[doc["doc_id"]]
    weights = dict(zip(sorted(total, key=lambda s: (s is None, s or "")), cycle((1, 2, 3))))
    target, full = {}, set()
    while True:  # what a full source cannot take goes to the others
        rest = sum(total.values()) - sum(3 * total[s] for s in full)
        shared = sum(w for s, w in weights.items() if s not in full)
        target = {s: 3 * total[s] if s in full else rest * w / shared for s, w in weights.items()}
        over = {s for s in target if target[s] > 3 * total[s] + 1e-6}
        if not over:
            break
        full |= over
    found, taken = {r.doc_id: r for r in jobs.source_mix(spark, tables).collect()}, Counter()
    for doc in docs:
        row = found[doc["doc_id"]]
        assert (row.size, row.source_size) == (size[doc["doc_id"]], total[doc["source"]])
        assert row.target == pytest.approx(target[doc["source"]]) and row.taken <= 3 * row.size
        assert row.size == 0 or row.taken % row.size == 0
        taken[doc["source"]] += row.taken
    # About fifty documents a source: no nearer than a part of its largest document.
    largest = {s: max(size[d["doc_id"]] for d in docs if d["source"] == s) for s in total}
    assert all(abs(taken[s] - target[s]) <= max(0.02 * target[s], largest[s] / 4) for s in total)


def test_pipeline(spark, tables, docs):
    stages, held = [], jobs.documents(spark, tables)
    for _, stage in corpus_pipeline.STAGES:
        held = corpus_pipeline.stage(stage(spark, held, tables), "test-pipeline")
        stages.append(held)
    assert all(s.columns == jobs.documents(spark, tables).columns for s in stages[:-1])
    texts = {d["doc_id"]: d["text"] for d in docs}
    spoken, distinct, apart, mixed, tokens = [[r.doc_id for r in s.select("doc_id").collect()] for s in stages]
    assert set(spoken) == {i for i, t in texts.items() if any(map(str.isalpha, t))}
    assert sorted(distinct) == sorted({texts[i].translate(ASCII): i for i in sorted(spoken)}.values())
    prints = [plain_fingerprint(texts[i]) for i in apart]
    assert len(set(prints)) == len(prints) and set(apart) <= set(distinct) and len(apart) > 0.8 * len(distinct)
    assert set(mixed) <= set(apart) and sorted(tokens) == sorted(mixed)
    assert {r.doc_id: r.decoded for r in stages[-1].collect()}.keys() == set(mixed)
