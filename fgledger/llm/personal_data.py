"""Find personal data, and words that give it away.

E-mail and network addresses, card and phone numbers are found by pattern.
Other words can reveal them: a name that only ever stands beside one address is
as good as the address. How strongly a word reveals a value is estimated from
the corpus, as the share of the value's information content that the word
carries: the pointwise mutual information of both over the information content
of the value. Words near a value that carry :data:`DISCLOSED` of it or more, in
enough documents and in different passages, are marked too, wherever they stand:
a name left in a heading would still give the address away.

Documents without text hold nothing. Repeated rows get equal results, and each counts.
"""

from __future__ import annotations

import re
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fgledger.llm.columns import unused
from fgledger.llm.flat_text import ALPHANUMERIC, by_slices, mix, utf8, words
from fgledger.session import new_work_dir

KINDS = ("email", "ip", "card", "phone", "term")
#: Words on each side of a value that may reveal it.
NEAR = 8
#: Share of a value's information from which a word discloses it, and the documents that must show so.
DISCLOSED, LEAST_DOCUMENTS = 0.8, 3

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number that fails from its first digit fails from any other, so only first digits are tried.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

SPAN = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
TERM = pa.struct([("term", pa.int64()), ("value", pa.int64()), ("passage", pa.int64())])
FOUND = ("doc_id long, version long, base array<struct<start:long, kind:int, end:long>>, "
         "terms array<struct<term:long, value:long, passage:long>>")
#: Bits by which most words are known not to be among the disclosing ones (2 MB, whatever their number).
FILTER_BITS = 1 << 24


def _emails(text: str) -> list[tuple[int, int]]:
    """Matches of a name, @ and a domain with a dot, found from each @ so that long words cost no more than their length."""
    out, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            last = domain.end()
            out.append((start, last))
        at = text.find("@", max(at + 1, last))
    return out


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    own = [int(x) for x in reversed(digits)]
    return (sum(own[::2]) + sum(sum(divmod(2 * x, 10)) for x in own[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of all values found by pattern, in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in ADDRESS.finditer(text)
              if all(len(x := part.lstrip("0")) <= 3 and int(x or 0) <= 255 for part in m[0].split("."))]
    for m in DIGITS.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def _number(value: str) -> int:
    return int.from_bytes(blake2b(value.encode(), digest_size=8).digest(), "little", signed=True)


def _characters(data: np.ndarray, begin: int, end: int, spans: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Where each character of a text begins in the bytes (and the text's end), and which characters are in a span."""
    places = np.append(np.flatnonzero((data[begin:end] & 0xC0) != 0x80) + begin, end)
    taken = np.zeros(len(places) - 1, bool)
    for start, _, to in spans:
        taken[start:to] = True
    return places, taken


def _search(part: pa.RecordBatch) -> pa.RecordBatch:
    texts = part["text"]
    data, offsets = utf8(texts)
    # Every kind holds a digit or an @.
    signs = np.append(0, np.cumsum(((data >= 48) & (data < 58)) | (data == 64)))
    likely = np.flatnonzero(signs[offsets[1:]] > signs[offsets[:-1]])
    base: list[list[tuple]] = [[] for _ in range(len(texts))]
    terms: list[list[tuple]] = [[] for _ in range(len(texts))]
    chosen = texts.take(pa.array(likely))
    found = words(chosen, ALPHANUMERIC, lower=True)
    raw, begin = utf8(chosen)
    for k, (t, text) in enumerate(zip(likely, chosen.to_pylist())):
        base[t] = spans = pattern_spans(text)
        first, last = found.first[k:k + 2]
        if not spans:
            continue
        places, taken = _characters(raw, begin[k], begin[k + 1], spans)
        for start, kind, end in spans:
            i = first + np.searchsorted(found.end[first:last], places[start], side="right")
            j = first + np.searchsorted(found.start[first:last], places[end])
            around = [*range(max(first, i - NEAR), i), *range(j, min(last, j + NEAR))]
            passage = int(np.bitwise_xor.reduce(mix(found.hash[around])).view(np.int64)) if around else 0
            value = _number(f"{kind}:{text[start:end].lower()}")
            for w, at, to in zip(around, *(np.searchsorted(places, x[around]).tolist() for x in (found.start, found.end))):
                if to - at > 2 and not taken[at:to].any():
                    terms[t].append((int(found.hash[w].view(np.int64)), value, passage))
    return pa.RecordBatch.from_arrays([
        part["doc_id"], part["version"],
        pa.array([[dict(zip(("start", "kind", "end"), x)) for x in own] for own in base], pa.list_(SPAN)),
        pa.array([[dict(zip(("term", "value", "passage"), x)) for x in dict.fromkeys(own)] for own in terms], pa.list_(TERM)),
    ], ["doc_id", "version", "base", "terms"])


def _word_counts(part: pa.RecordBatch) -> pa.RecordBatch:
    """In how many of these texts each word stands."""
    found = words(part["text"], ALPHANUMERIC, lower=True)
    order = np.lexsort((found.text, found.hash))
    word, text = found.hash[order], found.text[order]
    new = np.append(True, (word[1:] != word[:-1]) | (text[1:] != text[:-1]))[:len(word)]
    values, counts = np.unique(word[new], return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts, pa.int64())], ["term", "n"])


def _term_places(docs: DataFrame, telling: DataFrame) -> DataFrame:
    """Where the ``telling`` terms stand in the texts, outside of values: a row for each document and term."""
    slot = F.pmod("term", F.lit(FILTER_BITS))
    rows = (telling.groupBy(F.shiftright(slot, 5).alias("at"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(term, {FILTER_BITS}) & 31 as int))")).alias("bits")).collect())
    bits = np.zeros(FILTER_BITS // 32, np.uint32)
    bits[[r["at"] for r in rows]] = [r["bits"] for r in rows]
    shared = docs.sparkSession.sparkContext.broadcast(bits)  # bounded by FILTER_BITS, not by the input

    def scan(part: pa.RecordBatch) -> pa.RecordBatch:
        texts, out = part["text"], []
        data, offsets = utf8(texts)
        found = words(texts, ALPHANUMERIC, lower=True)
        place = found.hash & np.uint64(FILTER_BITS - 1)
        likely = np.flatnonzero(shared.value[place >> np.uint64(5)] >> (place & np.uint64(31)).astype(np.uint32) & 1)
        of, first = np.unique(found.text[likely], return_index=True)
        for t, own in zip(of.tolist(), np.split(likely, first[1:])):
            places, taken = _characters(data, offsets[t], offsets[t + 1], pattern_spans(texts[t].as_py()))
            spans: dict[int, list[dict]] = {}
            for term, at, to in zip(found.hash[own].view(np.int64).tolist(), *(np.searchsorted(places, x[own]).tolist() for x in (found.start, found.end))):
                if not taken[at:to].any():
                    spans.setdefault(term, []).append({"start": at, "kind": KINDS.index("term"), "end": to})
            out += [(t, *x) for x in spans.items()]
        which, terms, spans = zip(*out) if out else ((), (), ())
        of = pa.array(which, pa.int64())
        return pa.RecordBatch.from_arrays([part["doc_id"].take(of), part["version"].take(of), pa.array(terms, pa.int64()), pa.array(spans, pa.list_(SPAN))],
                                          ["doc_id", "version", "term", "spans"])

    likely = docs.mapInArrow(by_slices(scan), "doc_id long, version long, term long, spans array<struct<start:long, kind:int, end:long>>")
    return likely.join(telling, "term")


def find_personal_data(docs: DataFrame, disclosed: float = DISCLOSED, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """Each document's ``doc_id``, the spans found by pattern (``base``) and those of words that disclose them (``added``).

    A span has its start and end in code points and the place of its kind in :data:`KINDS`.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "personal-data")
    own = docs.selectExpr("cast(doc_id as long) doc_id", "xxhash64(text) version", "text")
    own.mapInArrow(by_slices(_search), FOUND).write.parquet(path)
    found = spark.read.parquet(path)

    total = found.count()
    pairs = (found.select(F.explode(F.array_distinct(F.transform("terms", lambda x: F.struct(x["term"], x["value"], x["passage"])))).alias("x")).select("x.*")
             .groupBy("term", "value").agg(F.count("*").alias("both"), F.min("passage").alias("p"), F.max("passage").alias("q"))
             .where((F.col("both") >= least) & (F.col("p") != F.col("q"))))
    values = (found.select(F.explode(F.array_distinct(F.transform("terms", lambda x: x["value"]))).alias("value"))
              .groupBy("value").agg(F.count("*").alias("with_value")))
    counts = docs.select("text").mapInArrow(by_slices(_word_counts, limit=4 << 20), "term long, n long").groupBy("term").agg(F.sum("n").alias("with_term"))
    both = F.least("both", "with_term", "with_value")  # a document can hold both in several passages
    shared = F.log(total * both / (F.col("with_term") * F.col("with_value")))
    telling = (pairs.join(values, "value").join(counts, "term")
               .where(shared >= disclosed * F.log(F.lit(total) / F.col("with_value"))).select("term").distinct())
    path = new_work_dir(spark, "disclosing-terms")
    telling.write.parquet(path)
    added = (_term_places(own, spark.read.parquet(path))
             .groupBy(F.col("doc_id").alias("_doc"), F.col("version").alias("_version"))
             .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("spans")))).alias("added")))
    return (found.join(added, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("version") == F.col("_version")), "left")
            .select("doc_id", "version", "base", F.coalesce("added", F.array().cast("array<struct<start:long, kind:int, end:long>>")).alias("added")))


def redact(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with each value replaced by its kind in brackets, and each disclosing word by ``[term]``."""
    kinds = F.array(*map(F.lit, KINDS))
    doc, version, own = unused(docs, "of_doc", "of_version", "spans")
    spans = found.select(F.col("doc_id").alias(doc), F.col("version").alias(version), F.array_sort(F.concat("base", "added")).alias(own)).distinct()
    joined = docs.join(spans, F.col("doc_id").eqNullSafe(F.col(doc)) & (F.xxhash64("text") == F.col(version)), "left")
    # Where spans overlap, only what stands outside all of them is copied.
    step = lambda done, x: F.struct(
        F.concat(done["text"], F.when(x["start"] >= done["at"], F.concat(F.substring("text", (done["at"] + 1).cast("int"), (x["start"] - done["at"]).cast("int")),
                                                                         F.lit("["), F.element_at(kinds, x["kind"] + 1), F.lit("]"))).otherwise("")).alias("text"),
        F.greatest(done["at"], x["end"]).alias("at"))
    clean = F.aggregate(own, F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at")), step,
                        lambda done: F.concat(done["text"], F.substring("text", (done["at"] + 1).cast("int"), F.length("text"))))
    return joined.withColumn("text", F.when(F.size(own) > 0, clean).otherwise(F.col("text"))).select(*docs.columns)


def documents_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Numbers and places of personal data in all documents."""
    kinds = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.element_at(kinds, x["kind"] + 1), x["start"], x["end"])), ",")
    count = lambda k: F.size(F.filter("base", lambda x: x["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}")
    return find_personal_data(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", *map(count, range(4)), F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("base", "added"))).alias("spans"))
