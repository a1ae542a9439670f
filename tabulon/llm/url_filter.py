"""Filtering of web pages by wildcard rules on their URLs, all rules at once.

Rules are globs over the canonical URL (lower-cased host, then path).  All their
characters lie side by side in one long row of bits.  A bit is set while the
text read so far matches the rule up to there, so each character of a URL moves
all rules on with a shift and a mask, however many rules there are.  URLs of one
batch are read in step, one column of characters at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.tables import record_batch
from tabulon.sources.tables import read_table

#: Bytes for the states of the URLs that are read in step; with more rules, fewer URLs are.
STATE_BYTES = 16 << 20
URLS_AT_ONCE = 4096
#: A table of rules may hold this many; they go to every task.
MAX_RULES = 100_000
#: ASCII characters that end a word.
SEPARATORS = [code for code in range(128) if not chr(code).isalnum()]


@dataclass(frozen=True)
class SiteRule:
    """A verdict for a host with all its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


#: Verdicts on sites; the longest rule that fits a URL decides.
SITE_RULES = (
    SiteRule("allow", "org", "/"),
    SiteRule("block", "example.org", "/es/"),
    SiteRule("block", "example.org", "/en/1"),
    SiteRule("allow", "com", "/fr/"),
    SiteRule("block", "com", "/de/"),
)
#: Other pages are blocked if one of these globs matches: spam, and pages without prose.
BLOCKED_GLOBS = tuple(
    f"*^{words}^*"
    for words in (
        "casino", "poker", "slots", "betting", "payday-loans", "free-money", "cheap-pills", "viagra", "porn", "xxx",
        "adult", "escort", "warez", "torrent", "login", "signin", "signup", "register", "cart", "checkout", "wp-admin",
    )
)


def _few(table: DataFrame, *columns: str) -> list[Row]:
    """The distinct rows of a table of rules, after a check that they are few enough for every task."""
    rows = table.select(*columns).dropna().distinct().limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} rules")
    return rows


def site_rules(table: DataFrame) -> list[SiteRule]:
    """The rules of a table with ``verdict`` (allow or block), ``host`` and ``path``; rows with a null are no rules."""
    return sorted((SiteRule(*row) for row in _few(table, "verdict", "host", "path")), key=lambda rule: rule.text)


def blocked_globs(table: DataFrame) -> list[str]:
    """The globs of a table with the column ``glob``; nulls are no rules."""
    return sorted(row.glob for row in _few(table, "glob"))


class WildcardAutomaton:
    """Shift-And search for many globs, with 64 states in each machine word.

    State i means that the characters before place i of the row of rules have
    been read.  ``*`` is a loop on its state, for hosts only over characters other
    than ``/``.  ``^`` is one ASCII character that is no letter or digit, or the start
    or end of the text.  Globs match whole texts.
    """

    def __init__(self, globs: Sequence[str], host_stars: Sequence[bool]):
        places: dict[str, list[int]] = {"/": [], "^": []}  # where each character leads on to the next place
        loops, host_loops, starts, ends, accepted = [], [], [], [], []
        size = 0
        for glob, in_host in zip(globs, host_stars):
            starts += [size, size + 1] if glob.lstrip("*").startswith("^") else [size]
            for number, part in enumerate(glob.split("*")):
                if number:
                    (host_loops if in_host and number == 1 else loops).append(size)
                for char in part:
                    places.setdefault(char, []).append(size)
                    size += 1
            accepted += [size - 1, size] if glob.rstrip("*").endswith("^") else [size]
            ends.append(size)
            size += 1
        self.words = size // 64 + 1
        self.ends = np.array(ends, np.int64)
        self.first, self.accepted = self._mask(starts), self._mask(accepted)
        word_ends = self._mask(places.pop("^"))
        # Codes of characters, 0: letters, digits and all beyond ASCII that no glob has, 1: such separators.
        self.codes = {char: code for code, char in enumerate(sorted(places), 2)}
        self.moves = np.zeros((len(places) + 2, self.words), np.uint64)
        self.moves[1] = word_ends
        for char, code in self.codes.items():
            self.moves[code] = self._mask(places[char]) | (word_ends if ord(char) in SEPARATORS else np.uint64(0))
        self.stays = np.tile(self._mask(loops) | self._mask(host_loops), (len(self.moves), 1))
        self.stays[self.codes["/"]] = self._mask(loops)
        self.texts_at_once = int(np.clip(STATE_BYTES // (8 * self.words), 1, URLS_AT_ONCE))

    def _mask(self, places: Sequence[int]) -> np.ndarray:
        mask = np.zeros(self.words, np.uint64)
        at = np.array(places, np.uint64)
        np.bitwise_or.at(mask, (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63)))
        return mask

    def hits(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the texts and globs that match each other, pair by pair; a pair can occur twice."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(-lengths, kind="stable")
        chars = np.frombuffer("".join(texts[i] for i in order).encode("utf-32-le", "surrogatepass"), np.uint32)
        table = np.zeros(max(128, int(chars.max(initial=0)) + 1), np.uint16)
        table[SEPARATORS] = 1
        for char, code in self.codes.items():
            if ord(char) < len(table):
                table[ord(char)] = code
        codes = table[chars]
        lengths = lengths[order]
        starts = np.cumsum(lengths) - lengths
        state = np.tile(self.first, (len(texts), 1))
        for at in range(int(lengths.max(initial=0))):
            active = np.searchsorted(-lengths, -at, "left")  # texts longer than ``at`` come first
            code = codes[starts[:active] + at]
            now = state[:active]
            moved = now & self.moves[code]
            carry = moved >> np.uint64(63)
            moved = moved << np.uint64(1)
            moved[:, 1:] |= carry[:, :-1]
            state[:active] = moved | now & self.stays[code]
        state &= self.accepted
        text, word = np.nonzero(state)
        hit, bit = np.nonzero(np.unpackbits(state[text, word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        return order[text[hit]], np.searchsorted(self.ends, 64 * word[hit] + bit)

    def match(self, texts: Sequence[str]) -> np.ndarray:
        """For each text and glob, whether it matches."""
        matched = np.zeros((len(texts), len(self.ends)), bool)
        matched[self.hits(texts)] = True
        return matched


def judge_urls(
    pages: DataFrame, rules: Sequence[SiteRule] = SITE_RULES, blocked: Sequence[str] = BLOCKED_GLOBS
) -> DataFrame:
    """The verdict on every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``.

    The host stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    with A to Z lower-cased; the path goes on up to ``?`` or ``#``.  Both are empty
    for null URLs and those without ``://``.  The longest site rule that fits
    decides and is named in ``rule``; else ``rule`` is null, and a page is blocked
    if a glob of ``blocked`` matches host and path: ``*`` stands for any characters,
    ``^`` for the start or end of a word.  Rules can come from tables through
    ``site_rules`` and ``blocked_globs``.  Repeated rows are judged
    alike; further columns are not looked at.
    """
    by_length = sorted(rules, key=lambda rule: -len(rule.text))
    globs = [glob for rule in by_length for glob in (f"{rule.host}{rule.path}*", f"*.{rule.host}{rule.path}*")]
    in_host = [number % 2 == 1 for number in range(len(globs))]
    texts, verdicts = [rule.text for rule in by_length], [rule.verdict for rule in by_length]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = WildcardAutomaton([*globs, *blocked], [*in_host, *[False] * len(blocked)])
        for whole in batches:
            for start in range(0, whole.num_rows, automaton.texts_at_once):
                batch = whole.slice(start, automaton.texts_at_once)
                hosts, paths = (batch.column(name).to_pylist() for name in ("host", "path"))
                url, glob = automaton.hits([host + path for host, path in zip(hosts, paths)])
                longest = np.full(len(hosts), len(texts))
                on_site = glob < len(globs)
                np.minimum.at(longest, url[on_site], glob[on_site] // 2)
                spam = np.zeros(len(hosts), bool)
                spam[url[~on_site]] = True
                judged = [
                    (texts[i], verdicts[i]) if i < len(texts) else (None, "block" if bad else "allow")
                    for i, bad in zip(longest.tolist(), spam.tolist())
                ]
                made = record_batch(judged, rule=pa.string(), verdict=pa.string())
                names = ["page_id", "host", "path", "rule", "verdict"]
                yield pa.RecordBatch.from_arrays([*batch.columns, *made.columns], names)

    part = lambda group: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    host = F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    parted = pages.select("page_id", host.alias("host"), part(2).alias("path"))
    return parted.mapInArrow(run, "page_id long, host string, path string, rule string, verdict string")


def verdicts_on_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on the URL of every page."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
