"""How the wording of each source differs from that of the other sources of its language.

Each document is counted alone: one `bytes.translate` lowers A-Z and blanks all
separators, `bytes.split` cuts the words, and a Counter gives their frequencies.
Spark adds the sparse counts up; a word's sources then stand in one row, from
which tasks compare all sources' smoothed word shares, in exact integers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from heapq import nsmallest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.text import slices

#: Letters A-Z lowered, all other ASCII but a-z blanked; bytes of non-ASCII characters stay.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Sparse counts that a task combines at a time, and cells of the word-by-source tables it compares.
_ROWS_COMBINED, _CELLS = 1_000_000, 2_000_000


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their frequency and number of documents by lang and source, combined over many documents."""
    keys, waiting, n_waiting = ["lang", "source", "term"], [], 0

    def combined(tables: list[pa.Table]) -> pa.Table:
        sums = pa.concat_tables(tables).group_by(keys).aggregate([("n", "sum"), ("docs", "sum")])
        return sums.rename_columns([*keys, "n", "docs"] if sums.column_names[0] == "lang" else ["n", "docs", *keys])

    def batched(table: pa.Table) -> Iterator[pa.RecordBatch]:
        term = table.column("term").combine_chunks()
        term = pa.chunked_array([term]) if isinstance(term, pa.Array) else term
        # the bytes were cut out of valid text at ASCII characters alone
        table = table.set_column(table.column_names.index("term"), "term", pa.chunked_array([c.view(pa.string()) for c in term.chunks], pa.string()))
        yield from table.select([*keys, "n", "docs"]).to_batches(max_chunksize=50_000)

    for batch in slices(batches):
        row, terms, counts = [], [], []
        for i, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
            frequency = Counter((text or b"").translate(WORD_BYTES).split())
            row.extend([i] * len(frequency))
            terms.extend(frequency)
            counts.extend(frequency.values())
        at = pa.array(row, pa.int64())
        table = pa.table([batch.column("lang").take(at), batch.column("source").take(at), pa.array(terms, pa.binary()),
                          pa.array(counts, pa.int64()), pa.array(np.ones(len(terms), np.int64))], [*keys, "n", "docs"])
        waiting, n_waiting = [*waiting, combined([table])], n_waiting + len(terms)
        if n_waiting > _ROWS_COMBINED:
            yield from batched(combined(waiting))
            waiting, n_waiting = [], 0
    if waiting:
        yield from batched(combined(waiting))


def word_shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * (counts + 1) / totals), exactly, for totals below 9 * 10^15."""
    rest, share = counts + 1, 0
    for _ in range(3):  # long division, three decimals at a time
        whole, rest = np.divmod(rest * 1000, totals)
        share = share * 1000 + whole
    return share + 1


def _excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """What sets each source apart from the others of its language, and by how much.

    `docs` has text, lang and source; null counts as ''. Words are runs of ASCII
    letters and non-ASCII characters. A language keeps those in at least
    `min_docs` of its documents. A word's share in a source, or in all of the
    language, is smoothed by one and counted in billionths, and shares p and q
    differ by (p - q)^2 / q, rounded down.

    Returns lang, source, part, item, value and rank (from 1, largest value
    first, ties by item). In part `pair`, item is each other source of the
    language and value the difference summed over all kept words. In part `term`,
    item is a word that the source uses more than its language does, down to rank
    `top_terms`. Equal documents each count; a source without words has pairs
    alone. No documents, no rows.

    There is a row for every two sources of a language, and each task holds as
    many numbers: sources are meant to number thousands at most.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = docs.mapInArrow(_word_counts, "lang string, source string, term string, n long, docs long")
    # dealt by word, so that both groupings below need no further exchange
    by_source = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    words = by_source.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list("source").alias("sources"), F.collect_list("n").alias("counts"))
    words = words.where(F.col("docs") >= min_docs).drop("docs").checkpoint()

    # a row per source: as many as the result has at the least
    groups = docs.select("lang", "source").distinct().checkpoint()
    in_source = words.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("s")).groupBy("lang", F.col("s.sources").alias("source"))
    sizes = groups.join(in_source.agg(F.sum("s.counts").alias("n")), ["lang", "source"], "left").collect()
    languages = {r.lang: (r.terms, r.n) for r in words.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("n")).collect()}
    named: dict[str, dict[str, int]] = defaultdict(dict)
    for r in sorted(sizes, key=lambda r: (r.lang, r.source)):
        named[r.lang][r.source] = r.n or 0

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: dict[str, np.ndarray] = {}
        top: dict[tuple[str, str], list[tuple[int, bytes]]] = defaultdict(list)
        for batch in batches:
            rows = defaultdict(list)
            for i, lang in enumerate(batch.column("lang").to_pylist()):
                rows[lang].append(i)
            for lang, places in rows.items():
                sources, (n_terms, n_all) = list(named[lang]), languages[lang]
                column = {s: i for i, s in enumerate(sources)}
                totals = np.array([named[lang][s] for s in sources], np.int64) + n_terms
                step = max(1, _CELLS // len(sources))
                for at in range(0, len(places), step):
                    part = batch.take(pa.array(places[at : at + step]))
                    counts = np.zeros((part.num_rows, len(sources)), np.int64)
                    row = np.repeat(np.arange(part.num_rows), part.column("sources").value_lengths().to_numpy())
                    counts[row, [column[s] for s in part.column("sources").flatten().to_pylist()]] = part.column("counts").flatten().to_numpy()
                    shares = word_shares(counts, totals)
                    sums = pairs.setdefault(lang, np.zeros((len(sources),) * 2, np.int64))
                    for i in range(len(sources)):
                        sums[i] += _excess(shares[:, i : i + 1], shares).sum(axis=0)
                    overall = word_shares(part.column("n").to_numpy()[:, None], np.int64(n_all + n_terms))
                    excess = np.where((counts > 0) & (shares > overall), _excess(shares, overall), -1)
                    terms = part.column("term").cast(pa.binary())
                    for i, source in enumerate(sources):
                        found = np.flatnonzero(excess[:, i] >= 0)
                        if len(found) > top_terms:
                            least = np.partition(excess[found, i], -top_terms)[-top_terms]
                            found = found[excess[found, i] >= least]
                        new = zip((-excess[found, i]).tolist(), terms.take(pa.array(found)).to_pylist())
                        top[lang, source] = nsmallest(top_terms, [*top[lang, source], *new])
        out = [(lang, s, "pair", other, int(sums[i, j])) for lang, sums in pairs.items()
               for i, s in enumerate(named[lang]) for j, other in enumerate(named[lang]) if i != j]
        out += [(lang, s, "term", term.decode("utf-8", "replace"), -value) for (lang, s), best in top.items() for value, term in best]
        for at in range(0, len(out), 50_000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64() if i == 4 else pa.string()) for i, c in enumerate(zip(*out[at : at + 50_000]))],
                ["lang", "source", "part", "item", "value"])

    found = words.mapInArrow(compared, "lang string, source string, part string, item string, value long")
    # pairs of a language that keeps no word are 0 apart
    others = groups.join(groups.withColumnRenamed("source", "item"), "lang").where("source <> item")
    found = found.unionByName(others.select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value")))
    found = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.expr("row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)")
    # the first bound alone lets tasks drop lower ranks before the exchange
    most = max(top_terms, *map(len, named.values())) if named else top_terms
    return found.withColumn("rank", rank).where((F.col("rank") <= most) & ((F.col("part") == "pair") | (F.col("rank") <= top_terms)))
