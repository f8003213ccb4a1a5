"""URL filtering with wildcard rules, all matched at once.

The rules become globs over one canonical form of a URL: a dot, the host, a
separator byte that no UTF-8 text holds, and the path. The globs' literals are
packed into the bits of a few machine words. Reading a byte shifts all partial
matches ahead by one and keeps those whose next literal is that byte
(Shift-And), so the cost of a URL depends on its length and hardly on the
number of rules.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.llm.text import byte_view

SEPARATOR = b"\xff"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """Judges a host with all its subdomains, for paths that start with `path`.

    `*` stands for any bytes and `?` for any one byte.
    """

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def glob(self) -> bytes:
        return b"*." + self.host.encode() + SEPARATOR + self.path.encode() + b"*"


class GlobMasks:
    """Bit masks of a list of globs, each of which must match a whole byte string."""

    def __init__(self, globs: list[bytes]):
        literals, owner = [], []
        for i, glob in enumerate(globs):
            for byte in glob.replace(b"*", b""):
                literals.append(byte)
                owner.append(i)
        words = max(1, -(-len(literals) // 64))
        self.accepts = np.zeros((256, words), np.uint64)  # literals that a byte satisfies
        self.stays = np.zeros(words, np.uint64)  # literals followed by a star
        self.opens = np.zeros(words, np.uint64)  # first literals of globs that start with a star
        self.starts = np.zeros(words, np.uint64)  # first literals of all globs
        self.last: list[tuple[int, np.uint64] | None] = []
        self.empty = [set(g) <= {ord("*")} for g in globs]
        self.any = [b"*" in g for g in globs]
        bit = 0
        for glob in globs:
            first, mark = True, None
            for k, byte in enumerate(glob):
                if byte == ord("*"):
                    continue
                word, mask = bit // 64, np.uint64(1 << (bit % 64))
                if byte == ord("?"):
                    self.accepts[:, word] |= mask
                else:
                    self.accepts[byte, word] |= mask
                if first:
                    self.starts[word] |= mask
                    if k:
                        self.opens[word] |= mask
                if glob[k + 1 : k + 2] == b"*":
                    self.stays[word] |= mask
                first, mark, bit = False, (word, mask), bit + 1
            self.last.append(mark)

    def match(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Which glob matches which string: one row for each string."""
        size = np.diff(offsets)
        order = np.argsort(-size, kind="stable")
        longest = size[order]
        state = np.zeros((len(size), len(self.starts)), np.uint64)
        one, top = np.uint64(1), np.uint64(63)
        for k in range(int(longest[0]) if len(longest) else 0):
            active = int(np.searchsorted(-longest, -k, side="left"))  # strings longer than k
            now = state[:active]
            moved = now << one
            moved[:, 1:] |= now[:, :-1] >> top
            moved = (moved & ~self.starts) | (self.starts if k == 0 else self.opens)
            state[:active] = (moved & self.accepts[data[offsets[order[:active]] + k]]) | (now & self.stays)
        found = np.zeros((len(size), len(self.last)), bool)
        for i, mark in enumerate(self.last):
            if mark is None:
                found[order, i] = self.any[i] | (longest == 0)
            else:
                found[order, i] = (state[:, mark[0]] & mark[1]) != 0
        return found


def judge_urls(pages: DataFrame, rules: list[UrlRule], url: str = "url", default: str = "allow") -> DataFrame:
    """`pages` with host, path, rule and verdict.

    Of the rules that fit, the longest wins, and of equally long ones the first.
    Where none fits, rule is null and the verdict is `default`. Null URLs and
    those without `://` have an empty host and path. Columns of `pages` that
    bear one of the new names are replaced.
    """
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    host, path = F.translate(part(1), CAPITALS, SMALL), part(2)
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    ready = pages.select(*kept, host.alias("host"), path.alias("path"))
    ranked = sorted(rules, key=lambda r: -len(r.name))
    masks = GlobMasks([r.glob() for r in ranked])
    names = pa.array([r.name for r in ranked] + [None], pa.string())
    verdicts = pa.array([r.verdict for r in ranked] + [default], pa.string())

    def run(batches):
        for batch in batches:
            kind = pa.large_binary()
            hosts, paths = batch.column("host").cast(kind), batch.column("path").cast(kind)
            whole = pc.binary_join_element_wise(pa.scalar(b".", kind), hosts, pa.scalar(SEPARATOR, kind), paths, pa.scalar(b"", kind))
            found = masks.match(*byte_view(whole))
            found = np.concatenate([found, np.ones((len(found), 1), bool)], axis=1)
            first = pa.array(found.argmax(1))
            yield pa.RecordBatch.from_arrays(
                batch.columns + [names.take(first), verdicts.take(first)], names=batch.schema.names + ["rule", "verdict"]
            )

    schema = StructType([*ready.schema.fields]).add("rule", "string").add("verdict", "string")
    return ready.mapInArrow(run, schema)
