"""Removal of lines that repeat an earlier line, exactly or with a few words changed.

Equal lines meet by hash.  Two lines also count as repeats if one word in ten of
the shorter one is replaced, added or dropped (in lines under 20 words, one word).

Short lines with one edit between them meet by their deletion neighbourhood: every
line emits the hashes of all sequences with one word deleted, and equal ones are
joined.  Only lines that can have such a partner do so: one edit leaves the first or
the last half of a line's words unchanged, so a line whose halves occur nowhere else
is left out.

Long lines meet by runs of words.  Each emits its runs with the smallest hashes, as
many as it takes for more of them to lie apart than edits are allowed.  If two lines
shared none of these, every such run of one of them would have an edit in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.tables import clear_shuffles, free_name, record_batch, stored, stored_meanwhile
from tabulon.sources.tables import read_table

#: From so many words on, lines may differ; shorter ones must be equal.
NEAR_WORDS = 5
#: One edit is allowed for so many words, and one in shorter lines.
WORDS_AN_EDIT = 10
#: From so many words on, more than one edit is allowed.
LONG_WORDS = 2 * WORDS_AN_EDIT
#: Words in a run.  Every long line has room for more runs side by side than edits are allowed.
RUN_WORDS = 5
#: How many runs count as common, and about how many documents they are counted in.
COMMON_RUNS, SAMPLE_DOCUMENTS = 2000, 4000
#: Documents that a task splits into lines at once.
SLICE_ROWS = 500
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
#: Places for common runs, each at the one that its last 16 bits name.
SLOTS = 1 << 16
LINE = "doc_id long, line long"


def signed_hash(data: bytes) -> int:
    value = xxhash.xxh3_64_intdigest(data)
    return value - (1 << 64) if value >> 63 else value


def half_keys(words: list[bytes]) -> list[int]:
    """Keys of which two lines within one edit share at least one.

    If the shorter of two such lines has s words, they have their first or their
    last s // 2 words in common; each line is keyed as the shorter and as the longer one.
    """
    keys = []
    for n in {len(words) // 2, (len(words) - 1) // 2}:
        keys += [signed_hash(b"<" + b" ".join(words[:n])), signed_hash(b">" + b" ".join(words[len(words) - n :]))]
    return keys


def allowed_edits(words: int) -> int:
    """Words that may differ between a line of so many words and a longer or equally long one."""
    return max(1, words // WORDS_AN_EDIT)


def run_hashes(words: list[bytes], common: np.ndarray | None = None) -> np.ndarray:
    """Hash of the run that starts at each word, as far as there are RUN_WORDS words left.

    Those of ``common`` runs are the greatest: a line sends its smallest hashes, so lines
    that only share common runs seldom meet.
    """
    hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
    count = max(0, len(words) - RUN_WORDS + 1)
    runs = np.zeros(count, np.uint64)
    for i in range(RUN_WORDS):
        runs += hashes[i : i + count]
        runs *= np.uint64(FACTOR)
    runs ^= runs >> np.uint64(32)
    runs *= np.uint64(FACTOR)
    runs >>= np.uint64(1)
    if common is not None:
        runs[common[runs & np.uint64(SLOTS - 1)] == runs] |= np.uint64(1 << 63)
    return runs


def common_runs(docs: DataFrame) -> np.ndarray:
    """The most common runs in a bounded sample of documents, each in its slot; of two in one slot, one stays.

    They only change which runs lines send, never which lines are found.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column("text"):
                runs = np.unique(run_hashes(text.as_py().encode().split()))
                yield pa.RecordBatch.from_pydict({"run": runs.view(np.int64)})

    every = max(1, docs.count() // SAMPLE_DOCUMENTS)
    sample = docs.where(F.col("text").isNotNull() & (F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)).select("text")
    counts = sample.mapInArrow(run, "run long").groupBy("run").agg(F.count("*").alias("n")).where("n > 2")
    found = counts.orderBy(F.desc("n"), "run").limit(COMMON_RUNS).select("run").toArrow().column("run")
    runs = np.sort(found.to_numpy().view(np.uint64))
    slots = np.full(SLOTS, ~np.uint64(0))
    slots[runs & np.uint64(SLOTS - 1)] = runs
    return slots


def run_keys(runs: np.ndarray, edits: int) -> list[int]:
    """The smallest hashes of a line's runs, up to the one that makes ``edits + 1`` of them lie apart."""
    order = np.argsort(runs, kind="stable")
    near = bytearray(len(runs) + 2 * RUN_WORDS)  # runs that overlap one counted before
    apart = size = 0
    for size, at in enumerate(order.tolist(), 1):
        if not near[at + RUN_WORDS]:
            near[at + 1 : at + 2 * RUN_WORDS] = b"\1" * (2 * RUN_WORDS - 1)
            apart += 1
            if apart > edits:
                break
    return list(set(runs[order[:size]].view(np.int64).tolist()))


def line_keys(docs: DataFrame, near_words: int = NEAR_WORDS) -> DataFrame:
    """A row for each line with a word in it: its place, words, a 128-bit hash in two parts, half keys and run keys."""
    common = common_runs(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part.slice(at, SLICE_ROWS) for part in batches for at in range(0, part.num_rows, SLICE_ROWS)):
            rows = []
            for doc, text in zip(*batch.columns):
                doc, text = doc.as_py(), (text.as_py() or "").encode()
                lines = [line.split() for line in text.split(b"\n")]
                long_words = max(LONG_WORDS, near_words)
                hashes = run_hashes(text.split(), common) if max(map(len, lines)) >= long_words else None
                start = 0
                for number, words in enumerate(lines):
                    if words:
                        n, whole = len(words), b" ".join(words)
                        halves = half_keys(words) if near_words <= n <= LONG_WORDS else []
                        runs = []
                        if n >= long_words:
                            runs = run_keys(hashes[start : start + n - RUN_WORDS + 1], allowed_edits(n))
                        rows.append((doc, number, n, signed_hash(whole), signed_hash(b"\n" + whole), halves, runs))
                        start += n
            long = pa.int64()
            keys = pa.list_(long)
            yield record_batch(rows, doc_id=long, line=long, size=long, hash=long, more=long, halves=keys, runs=keys)

    known = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    return known.mapInArrow(run, f"{LINE}, size long, hash long, more long, halves array<long>, runs array<long>")


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def deletion_hashes(words: list[bytes]) -> tuple[int, np.ndarray]:
    """Hash of the word sequence, and of the sequence without each of its words, in one pass.

    A sequence hashes to the sum of its words' hashes times powers of FACTOR modulo 2**64.
    """
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(len(words), FACTOR, np.uint64))
        terms = word_hashes(words) * powers
        upto = np.cumsum(terms)
        without = upto - terms + (upto[-1] - upto) * np.uint64(INVERSE)
    return int(upto[-1:].view(np.int64)[0]), without.view(np.int64)


def neighbourhoods(lines: DataFrame) -> DataFrame:
    """All variants of each line: ``variant`` hash and ``gap``, the place of the deleted word (-1: none)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                hashes = [deletion_hashes(words.encode().split(b" ")) for words in batch.column("words").to_pylist()]
                sizes = [len(without) + 1 for _, without in hashes]
                place = {name: np.repeat(batch.column(name).to_numpy(), sizes) for name in ("doc_id", "line")}
                variants = np.concatenate([np.append(without, whole) for whole, without in hashes])
                gaps = np.concatenate([np.append(np.arange(size - 1), -1) for size in sizes])
                yield pa.RecordBatch.from_pydict({**place, "variant": variants, "gap": gaps})

    return lines.select("doc_id", "line", "words").mapInArrow(run, f"{LINE}, variant long, gap long")


def word_edits(one: str, other: str) -> int | None:
    """Words replaced, added or dropped between two lines, or None if that is more than allowed."""
    a, b = sorted((one.split(" "), other.split(" ")), key=len)
    most = allowed_edits(len(a))
    if len(b) - len(a) > most or len(set(b).difference(a)) > most:
        return None
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    a, b = a[start:], b[start:]
    end = next((i for i, (x, y) in enumerate(zip(reversed(a), reversed(b))) if x != y), len(a))
    a, b = a[: len(a) - end], b[: len(b) - end]
    if not a:
        return len(b)
    # Myers' bit-parallel edit distance: bits tell where a column of distances rises and falls.
    places: dict[str, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full, last = (1 << len(a)) - 1, 1 << (len(a) - 1)
    up, down, edits = full, 0, len(a)
    for word in b:
        same = places.get(word, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rises, falls = down | ~(diagonal | up) & full, up & diagonal
        edits += bool(rises & last) - bool(falls & last)
        rises, falls = (rises << 1 | 1) & full, falls << 1 & full
        up, down = falls | ~(same | down | rises) & full, rises & (same | down)
    return edits if edits <= most else None


def word_marks(words: list[bytes]) -> tuple[int, int]:
    """128 bits of a long line, as two numbers: each word turns over the bit that its hash names.

    An edit changes two bits at most.
    """
    marks = 0
    if len(words) >= LONG_WORDS:
        for word in words:
            marks ^= 1 << (crc32(word) & 127)
    half = 1 << 63
    return (marks & 2 * half - 1) - half, (marks >> 64) - half


def lines_at(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The words of the lines at ``places`` (``doc_id``, ``line``), joined by single spaces, and their ``word_marks``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, numbers in zip(*batch.columns):
                lines = text.as_py().encode().split(b"\n")
                for n in numbers.as_py():
                    if n < len(lines):
                        words = lines[n].split()
                        rows.append((doc.as_py(), n, b" ".join(words).decode(), *word_marks(words)))
            long = pa.int64()
            yield record_batch(rows, doc_id=long, line=long, words=pa.string(), low=long, high=long)

    wanted = places.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
    texts = docs.where("text IS NOT NULL").select("doc_id", "text").join(wanted, "doc_id")
    return texts.mapInArrow(run, f"{LINE}, words string, low long, high long").dropDuplicates(["doc_id", "line"])


def one_edit_pairs(lines: DataFrame) -> DataFrame:
    """Pairs of lines (``at``, ``earlier``) that seem to be one edit apart, by their deletion neighbourhoods."""
    at = F.struct("doc_id", "line").alias("at")
    variants = stored(neighbourhoods(lines).select("variant", "gap", at), "line_variants")

    # Replaced word: equal variants with the gap at the same place; the earliest stands for all.
    cut = variants.where("gap >= 0")
    first = cut.groupBy("variant", "gap").agg(F.min("at").alias("earlier"), F.count("*").alias("n"))
    replaced = cut.join(stored(first.where("n > 1"), "line_variant_firsts"), ["variant", "gap"])
    # Added or dropped word: a variant of the longer line equals the whole shorter one.
    whole = variants.where("gap < 0").select("variant", F.col("at").alias("shorter"))
    grown = cut.join(whole, "variant").groupBy("variant", "shorter").agg(F.min("at").alias("longer"))
    longer = cut.join(whole, "variant").select("at", F.col("shorter").alias("earlier"))
    return (
        replaced.select("at", "earlier")
        .union(longer)
        .union(grown.select(F.col("shorter").alias("at"), F.col("longer").alias("earlier")))
        .where("earlier < at")
        .distinct()
    )


def verified(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """The ``pairs`` whose words differ by no more than allowed, with ``edits``; the earliest partner of each line."""
    text = lines.select(F.struct("doc_id", "line").alias("at"), "words")
    earlier = text.select(F.col("at").alias("earlier"), F.col("words").alias("earlier_words"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = batch.column("words").to_pylist(), batch.column("earlier_words").to_pylist()
            edits = pa.array(map(word_edits, one, other), pa.int32())
            yield batch.select(["at", "earlier"]).append_column("edits", edits).filter(edits.is_valid())

    place = "struct<doc_id: bigint, line: bigint>"
    near = pairs.join(text, "at").join(earlier, "earlier")
    near = near.mapInArrow(verify, f"at {place}, earlier {place}, edits int")
    return near.groupBy("at").agg(F.min(F.struct("earlier", "edits")).alias("near")).select("at", "near.*")


def meeting_lines(lines: DataFrame, keys: str, copies: DataFrame) -> DataFrame:
    """``key``, ``at`` and ``size`` of each line that shares a key with different lines, as a stored table.

    The keys alone are counted first, so the join that fetches their lines can be split at
    keys of very many lines and leaves out the many keys of one line only.
    """
    keyed = lines.select("doc_id", "line", "size", F.explode(keys).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    shared = stored(shared, f"line_{keys}_shared")
    clear_shuffles(lines.sparkSession)
    # Tables of keys are small beside those of lines, so they are hashed rather than sorting both.
    found = keyed.join(shared.hint("shuffle_hash"), "key", "left_semi")
    found = found.join(copies.select("at.*"), ["doc_id", "line"], "left_anti")
    return stored(found.select("key", F.struct("doc_id", "line").alias("at"), "size"), f"line_{keys}")


def near_repeats(docs: DataFrame, halves: DataFrame, runs: DataFrame) -> DataFrame:
    """Lines that are a few edits away from an earlier one: their place, that of the earlier line, ``edits``.

    ``halves`` and ``runs`` are the ``meeting_lines`` by half keys and by run keys.
    """
    # Counts that join their own rows are tables, so the join can be split at keys of very many lines.
    firsts = runs.groupBy("key").agg(F.min(F.struct("at", "size")).alias("first"), F.count("*").alias("n")).where("n > 1")
    runs = stored(runs.join(stored(firsts.drop("n"), "line_run_firsts"), "key"), "line_runs_with_firsts")
    # Lines can't be near if their lengths differ by more than the edits allowed.
    alike = lambda other: F.expr(f"abs(size - {other}) <= greatest(1, least(size, {other}) div {WORDS_AN_EDIT})")

    of = lambda rows, short: rows.select("at.*").distinct().withColumn("short", F.lit(short))
    places = stored(of(halves, True).union(of(runs, False)), "line_places")
    texts = stored(lines_at(docs, places), "line_candidates")
    clear_shuffles(docs.sparkSession)
    one_edit = one_edit_pairs(texts.join(places.where("short"), ["doc_id", "line"], "left_semi"))

    # Most lines are near the first line of the group that they share most runs with; only the
    # others are compared with all earlier lines of their groups.
    later = runs.where("first.at < at")
    shared = later.where(alike("first.size")).groupBy("at", F.col("first.at").alias("first")).agg(F.count("*").alias("n")).groupBy("at")
    likely = shared.agg(F.max_by("first", "n").alias("earlier"))
    near = stored(verified(one_edit.union(likely).distinct(), texts), "line_near_firsts")
    clear_shuffles(docs.sparkSession)
    marks = texts.select(F.struct("doc_id", "line").alias("at"), "low", "high")
    marks = marks.join(runs.groupBy("at").agg(F.collect_set("key").alias("keys")), "at")
    others = stored(later.join(near, "at", "left_anti").select("key", "at", "size").join(marks, "at"), "line_others")
    partners = runs.join(others.select("key").distinct(), "key", "left_semi").join(marks, "at")
    partners = partners.select("key", *(F.col(name).alias(f"earlier_{name}") for name in ("at", "size", "low", "high", "keys")))
    turned = "bit_count(low ^ earlier_low) + bit_count(high ^ earlier_high)"
    few = F.expr(f"{turned} <= 2 * greatest(1, least(size, earlier_size) div {WORDS_AN_EDIT})")
    once = F.expr("key = array_min(array_intersect(keys, earlier_keys))")  # lines may share many runs
    pairs = others.join(partners, "key").where("earlier_at < at").where(alike("earlier_size") & few & once)
    pairs = pairs.select("at", F.col("earlier_at").alias("earlier"))
    return near.union(verified(pairs, texts))


def repeated_lines(docs: DataFrame, near_words: int = NEAR_WORDS) -> DataFrame:
    """Every line that repeats an earlier one (by ``doc_id``, then line number).

    Columns: ``doc_id``, ``line`` (from 0), ``edits`` (0: equal), ``first_doc_id``
    and ``first_line``, an earlier line that it repeats, which may repeat another itself.
    Words are parted by ASCII white space, and lines are equal if their words are.
    Between lines of at least ``near_words`` words, one word for every ten of the shorter
    line, and at least one, may be replaced, added or dropped.  Lines without words, and
    documents without ``doc_id``, are left alone.  Rows that share a ``doc_id`` count as
    one document.  Null texts have no lines.
    """
    at = F.struct("doc_id", "line")
    with stored_meanwhile(line_keys(docs, near_words), "line_keys") as lines:
        groups = lines.groupBy("hash", "more").agg(F.min(at).alias("first"), F.count("*").alias("n")).where("n > 1")
        groups = stored(groups.drop("n"), "equal_lines")
        copies = lines.select("hash", "more", at.alias("at")).join(groups, ["hash", "more"]).where("at > first")
        copies = stored(copies.select("at", "first").distinct(), "line_copies")
        halves, runs = (meeting_lines(lines, keys, copies) for keys in ("halves", "runs"))
    clear_shuffles(docs.sparkSession)
    near = stored(near_repeats(docs, halves, runs), "near_lines")
    clear_shuffles(docs.sparkSession)
    # A copy of a line that is near an earlier one repeats that as well.
    of_first = near.select(F.col("at").alias("first"), "earlier", "edits")
    equal = copies.join(of_first, "first", "left").select("at", F.coalesce("earlier", "first").alias("earlier"), F.coalesce("edits", F.lit(0)).alias("edits"))
    return equal.union(near.select("at", "earlier", "edits")).select(
        "at.doc_id", "at.line", "edits", F.col("earlier.doc_id").alias("first_doc_id"), F.col("earlier.line").alias("first_line")
    )


def remove_repeated_lines(docs: DataFrame, near_words: int = NEAR_WORDS) -> DataFrame:
    """``docs`` with all columns, their texts without repeated lines (see ``repeated_lines``).

    No row goes; a document that only repeats others keeps an empty text.
    """
    key, lines = free_name(docs, "repeated_in"), free_name(docs, "repeated_lines")
    repeated = repeated_lines(docs, near_words)
    gone = repeated.groupBy(F.col("doc_id").alias(key)).agg(F.collect_set("line").alias(lines))
    text = docs.columns.index("text")
    n = len(docs.columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for value, gone in zip(batch.column(text), batch.column(n)):
                value, gone = value.as_py(), gone.as_py()
                if gone:
                    drop = set(gone)
                    value = "\n".join(line for i, line in enumerate(value.split("\n")) if i not in drop)
                texts.append(value)
            columns = batch.columns[:n]
            columns[text] = pa.array(texts, columns[text].type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:n])

    return docs.join(gone, F.col("doc_id") == F.col(key), "left").drop(key).mapInArrow(run, docs.schema)


def repeated_lines_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every repeated line of all documents."""
    return repeated_lines(read_table(spark, tables_dir, "documents"))
