"""Exact ranked search by words, with ball trees over sparse document vectors.

A document's vector holds, for each term, the part that the term adds to a score; a query is a set of terms, so the score is
the inner product of both. Each task arranges its documents in trees of balls. A ball's centre and radius bound the score of
everything inside, so the search opens the most promising ball first and stops when no other can reach the best scores found so
far. Scores themselves are whole numbers and exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappop, heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from spacetally.session import staged

#: ASCII letters and digits, lower-cased, and all other bytes above 127 make up terms; the rest separates them.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Texts are read in pieces of so many bytes.
PIECE = 1 << 22
#: Queries share a tree as long as they have no more terms than this together: the fewer terms, the closer the bounds.
SHARED = 128
#: Most entries in the table of a tree's documents by terms, and most documents in it.
TABLE, DOCUMENTS = 1 << 22, 1 << 12
#: Documents in a ball that isn't split any more.
LEAF = 64
#: Rounding of centres, radii and bounds stays far below this share.
SLACK = 1e-9


def terms_of(data: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in UTF-8, piece by piece."""
    start = 0
    while start < len(data):
        end = start + PIECE
        while end < len(data) and TERM_BYTES[data[end]] != 32:
            end += 1
        yield data[start:end].translate(TERM_BYTES).split()
        start = end


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all ``documents`` with terms hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class BallTree:
    """Documents (rows of ``parts``, whole numbers by term) in balls that halve down to ``LEAF`` documents."""

    def __init__(self, parts: np.ndarray):
        self.order = np.arange(len(parts))
        self.spans, self.children, self.centres, self.radii = [], [], [], []
        self._add(parts.astype(np.float64), 0, len(parts))
        self.parts = parts[self.order]
        self.centres = np.array(self.centres)

    def _add(self, points: np.ndarray, start: int, end: int) -> int:
        here = self.order[start:end]
        inside = points[here]
        centre = inside.mean(axis=0)
        apart = inside - centre
        squares = np.einsum("ij,ij->i", apart, apart)
        node = len(self.spans)
        self.spans.append((start, end))
        self.centres.append(centre)
        self.radii.append(math.sqrt(squares.max()) * (1 + SLACK))
        self.children.append(())
        if len(here) > LEAF and squares.max() > 0:
            far = apart[squares.argmax()]
            other = apart[(squares - 2 * (apart @ far)).argmax()]  # farthest from the farthest
            self.order[start:end] = here[np.argsort(apart @ (far - other), kind="stable")]
            middle = (start + end) // 2
            self.children[node] = (self._add(points, start, middle), self._add(points, middle, end))
        return node

    def search(self, terms: np.ndarray, keys: np.ndarray, best: list[tuple[int, int]], most: int) -> int:
        """Put documents into ``best``, a heap of up to ``most`` (score, -key), and return how many were scored."""
        length, scored = math.sqrt(len(terms)), 0
        bound = lambda node: (self.centres[node, terms].sum() + self.radii[node] * length) * (1 + SLACK)
        heap = [(-bound(0), 0)]
        while heap:
            upper, node = heappop(heap)
            if -upper < (best[0][0] if len(best) == most else 1):
                break
            for child in self.children[node]:
                heappush(heap, (-bound(child), child))
            if not self.children[node]:
                start, end = self.spans[node]
                scores = self.parts[start:end, terms].sum(axis=1)
                scored += end - start
                for i in np.flatnonzero(scores >= (best[0][0] if len(best) == most else 1)):
                    found = (int(scores[i]), -int(keys[self.order[start + i]]))
                    if len(best) < most:
                        heappush(best, found)
                    elif found > best[0]:
                        heappushpop(best, found)
        return scored


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, ``n`` (all terms of the text) and the numbers in ``vocabulary`` of the terms found there, with their counts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column("text").cast(pa.large_binary()):
                size, ids = 0, [np.zeros(0, np.int64)]
                for piece in terms_of(text.as_buffer().to_pybytes() if text.is_valid else b""):
                    size += len(piece)
                    ids.append(np.array([vocabulary[t] for t in piece if t in vocabulary], np.int64))
                found, often = np.unique(np.concatenate(ids), return_counts=True)
                sizes.append(size), terms.append(found), counts.append(often)
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(counted, "doc_id long, n long, terms array<int>, counts array<long>")


def _tables(batches: Iterator[pa.RecordBatch], weights: np.ndarray, documents: int, length: int, rows: int) -> Iterator[tuple]:
    """Up to ``rows`` documents at a time: their ids, and for every term found the document's place, the term and what it adds to a score."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            n = part.column("n").to_numpy()
            norm = 50 + np.array([50 * int(k) * documents // length for k in n], np.int64)
            flat = lambda name: part.column(name).flatten().to_numpy().astype(np.int64)
            place = np.repeat(np.arange(len(n)), part.column("terms").value_lengths().to_numpy())
            terms, counts = flat("terms"), flat("counts")
            yield part.column("doc_id").to_numpy(), place, terms, weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * norm[place]))


def search(docs: DataFrame, queries: DataFrame, most: int = 50, block: int = 5000) -> DataFrame:
    """The ``most`` best documents for every query, by BM25-like scores in whole numbers.

    ``docs``: doc_id (whole numbers) and text; ``queries``: item_id and text; other columns are ignored. A term's weight falls with the number of
    documents that hold it, and what it adds rises with its count in a document, the less the longer the document is. All documents
    count in these statistics; those without doc_id aren't returned. Null texts and those without terms match nothing. Equal scores are
    ranked by ascending doc_id; repeated rows are each ranked. Queries with equal item_id are taken as one with all their terms.

    Queries are read ``block`` at a time, and each block is searched for in all documents. Returns item_id, rank (from 1), doc_id and score.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], queries.select("item_id").schema.add("score", "long").add("doc_id", "long"))
    texts = queries.where("text is not null").groupBy("item_id").agg(F.concat_ws(" ", F.sort_array(F.collect_set("text"))).alias("text"))
    texts = staged(spark, texts)
    many = texts.count()
    for start in range(0, many, block):
        part = texts if many <= block else texts.orderBy("item_id").offset(start).limit(block)
        found = found.unionByName(_search_block(docs, {r["item_id"]: r["text"] for r in part.collect()}, queries.schema["item_id"].dataType, most))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.select("item_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= most)


def _search_block(docs: DataFrame, texts: dict, id_type, most: int) -> DataFrame:
    spark = docs.sparkSession
    named = {item: sorted({t for piece in terms_of(text.encode()) for t in piece}) for item, text in texts.items()}
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*named.values())))}
    counted = staged(spark, term_counts(docs, vocabulary))
    documents, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # terms of the block's queries
        holding[row["term"]] = row["count"]
    weights = np.array([term_weight(documents, int(h)) for h in holding], np.int64)
    items = [(item, np.array([vocabulary[t] for t in terms], np.int64)) for item, terms in named.items() if terms]

    groups = []
    for item, terms in items:
        if not groups or len(groups[-1][1].union(terms.tolist())) > SHARED:
            groups.append(([], set()))
        groups[-1][0].append((item, terms))
        groups[-1][1].update(terms.tolist())
    groups = [(members, np.array(sorted(terms))) for members, terms in groups]
    rows = max(LEAF, min(DOCUMENTS, TABLE // max([1, *(len(terms) for _, terms in groups)])))

    types = [to_arrow_type(id_type), pa.int64(), pa.int64()]

    def best_of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: [] for item, _ in items}
        for keys, place, terms, adds in _tables(batches, weights, documents, length, rows):
            for members, columns in groups:
                at = np.minimum(np.searchsorted(columns, terms), len(columns) - 1)
                ours = columns[at] == terms
                parts = np.zeros((len(keys), len(columns)), np.int64)
                parts[place[ours], at[ours]] = adds[ours]
                tree = BallTree(parts)
                for item, wanted in members:
                    tree.search(np.searchsorted(columns, wanted), keys, best[item], most)
        rows_found = [(item, score, -key) for item, heap in best.items() for score, key in heap]
        if rows_found:
            yield pa.RecordBatch.from_arrays([pa.array(column, type_) for column, type_ in zip(zip(*rows_found), types)], ["item_id", "score", "doc_id"])

    return counted.where("doc_id is not null and size(terms) > 0").mapInArrow(best_of_partition, f"item_id {id_type.simpleString()}, score long, doc_id long")
