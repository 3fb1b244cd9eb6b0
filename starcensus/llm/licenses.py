"""Detect license statements using conditional compression.

A block of text that contains a template compresses far better with that template as a zstandard
dictionary than without. Templates are ranked by the bytes they save. Since two licenses can differ
by a single word, each candidate template is then aligned in full with the block, word by word. The
sentences containing a match are also checked for qualifiers, and nearby ones for restrictions.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcensus.llm.alignment import FuzzyPattern, AlignedSpan
from starcensus.llm.batches import slice_batches
from starcensus.llm.documents import select_texts
from starcensus.llm.license_templates import SPDX_TAG, Template, load_standard_templates

# A candidate block is the text around a case-insensitive match of this pattern.
CUE_PATTERN = (
    r"licen[cs]e|copyright|rights\W+reserved|hereby\W+granted|public\W+domain"
    r"|creative\W+commons|\bcc\W+by\b|\bcc0\b|\b[al]?gpl"
)

# Words that express negation, restriction or obligation. A statement counts as altered if one is
# added, is missing, or appears in the surrounding sentence.
DECISIVE_WORDS = frozenset(
    """no not never non neither nor cannot isn aren wasn formerly previously
    only except excluding exception unless must shall prohibited forbidden
    commercial noncommercial noderivatives sharealike nc nd sa later""".split()
)

# Within a statement, these words distinguish one GPL variant from another.
_GPL_VARIANT_WORDS = frozenset(("lesser", "library", "affero"))

# Templates up to this length are notices, in which every word naming the license must match.
MAX_NOTICE_WORDS = 20

# A run of differing words longer than this is treated as a clause, not a copyright holder's name.
_NAME_WORDS = 10

# A restriction is a separate sentence that limits what a license grants. Restrictions are matched
# against normalized text within this many words of a statement.
RESTRICTION_WINDOW_WORDS = 60
_SUBJECT = (
    "(?:software|program|work|code|file|content|data|dataset|material|license|you)s?"
)
_ACTION = (
    "(?:(?:re)?(?:sell|selling|sold|sale)|used?|using|(?:re)?distribut(?:ed?|ion))"
)
_PROHIBITED = "(?:prohibited|forbidden|not (?:permitted|allowed))"
_DENIAL = f"(?:(?:may|must|shall|can) not|cannot|not (?:grant|include)|{_PROHIBITED})"
_RESTRICTION_CLAUSE = re.compile(
    rf"\b(?:{_SUBJECT} (?:\w+ ){{0,3}}{_DENIAL} (?:\w+ ){{0,6}}{_ACTION}"
    rf"|{_ACTION} (?:\w+ ){{0,8}}{_PROHIBITED}"
    r"|(?:no|not for) (?:commercial|resale|redistribution)"
    r"|(?:(?:non)?commercial|research|academic|educational|personal) (?:use|purposes) only)\b"
)
# A sentence that only refers to the license's own terms adds no restriction.
_COMPLIANCE_CLAUSE = re.compile(
    r"\bexcept (?:in compliance|in accordance|according|under the terms)\b"
)
# These licenses are already restrictive, so a nearby restriction most likely restates their terms.
_RESTRICTIVE = re.compile("-NC-|All-Rights-Reserved")

_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "https": "http",
    "+": "later",
}
_STOP_WORDS = ("v", "version")

_WORD = re.compile(r"\d+(?:\.\d+)*|(?<=\d)\+|[^\W\d_]+?(?=[vV]\d)|[^\W\d_]+")
_SENTENCE_END = re.compile(r"""[.!?]["')]*(?=\s)|\n[^\w\n]*+(?=\n|[A-Z][a-z])""")
_SUFFIX = re.compile(r"-(\w+)")
_IDENTIFIER = r"\w(?:[\w.:-]*\w)?\+?"
_OPERAND = rf"{_IDENTIFIER}(?: +WITH +{_IDENTIFIER})?"
_FIRST_OPERAND = re.compile(rf":[ \t(]*({_OPERAND})", re.IGNORECASE)
_NEXT_OPERAND = re.compile(rf"[ \t)]+(?:OR|AND)[ \t(]+({_OPERAND})", re.IGNORECASE)

# Zstandard does not search for matches in the last bytes of an input or a dictionary.
_PADDING = bytes(16)

_MIN_GAIN = 0.3
_SLAB_BYTES = 2**22
_FINDINGS_SCHEMA = (
    "array<struct<license: string, start: long, stop: long, saved_bytes: long, "
    "similarity: double, differences: array<string>, altered: boolean>>"
)


class Finding(NamedTuple):
    license: str
    start: int
    stop: int
    saved_bytes: int
    similarity: float
    differences: list[str]
    altered: bool


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    cues: str = CUE_PATTERN,
    min_similarity: float = 0.85,
) -> DataFrame:
    """Return each row's ``doc_id``, sorted distinct ``licenses`` and all ``findings`` in one scan.

    A finding has the statement's ``start`` and ``stop`` in code points, the ``saved_bytes``, and
    the word-level ``similarity`` and ``differences`` (``-missing`` and ``+added``). It is marked
    ``altered`` if a difference or the surrounding sentence negates or changes the terms, or if a
    sentence within ``RESTRICTION_WINDOW_WORDS`` restricts use, sale or distribution. Altered
    findings do not contribute to ``licenses``. An SPDX tag yields one finding per license in its
    expression. Matching ignores case, line breaks, comment markers and punctuation. A statement
    must contain a match of ``cues``.

    A null or empty text has no findings, and empty input yields empty output. Texts of any length
    are scanned in full, and rows are processed independently regardless of id. Other columns are
    ignored. If several templates match equally well, the first one listed is used.
    """
    templates = load_standard_templates() if templates is None else tuple(templates)
    for template in templates:
        if not re.search(cues, template.wording, re.IGNORECASE):
            raise ValueError(
                f"a template of {template.license} has no cue to find it by"
            )
    scan = partial(
        _scan_batches, templates=templates, cues=cues, min_similarity=min_similarity
    )
    unaltered_licenses = "filter(findings, finding -> NOT finding.altered).license"
    return (
        select_texts(docs)
        .withColumn("text", F.make_valid_utf8("text"))
        .mapInArrow(scan, f"doc_id long, findings {_FINDINGS_SCHEMA}")
        .selectExpr(
            "doc_id",
            f"sort_array(array_distinct({unaltered_licenses})) AS licenses",
            "findings",
        )
    )


class NormalizedText:
    """Text tokenized into normalized words, so that "GPLv3" matches "GPL, version 3.0"."""

    def __init__(self, raw: str) -> None:
        self.raw = raw
        self.spans = [
            span for span in _WORD.finditer(raw) if span[0].lower() not in _STOP_WORDS
        ]
        lowercased = (span[0].lower().removesuffix(".0") for span in self.spans)
        self.words = [_SPELLINGS.get(word, word) for word in lowercased]
        sentence_ends = (
            self.word_at(match.end()) for match in _SENTENCE_END.finditer(raw)
        )
        self._sentences = [0, *sentence_ends, len(self.words)]
        self._decisive = [
            i for i, word in enumerate(self.words) if word in DECISIVE_WORDS
        ]

    def word_at(self, offset: int) -> int:
        """Return the index of the word containing a code point offset, or else of the next word."""
        return bisect_right(self.spans, offset, key=re.Match.end)

    def offsets(self, match: AlignedSpan) -> tuple[int, int]:
        return self.spans[match.start].start(), self.spans[match.stop - 1].end()

    def qualifiers(self, match: AlignedSpan) -> list[str]:
        """Return decisive words in the rest of a match's sentences, plus any hyphenated suffix."""
        start = self._sentences[bisect_right(self._sentences, match.start) - 1]
        end = self._sentences[bisect_left(self._sentences, match.stop)]
        decisive_indices = self._decisive[
            slice(*(bisect_left(self._decisive, i) for i in (start, end)))
        ]
        context_words = [
            self.words[i] for i in decisive_indices if not match.start <= i < match.stop
        ]
        suffix = _SUFFIX.match(self.raw, self.offsets(match)[1])
        return context_words + ([suffix[1]] if suffix else [])

    def riders(self, match: AlignedSpan, matched_indices: set[int]) -> list[str]:
        """Return the words of nearby restrictions, skipping sentences that overlap any match."""
        window_start = max(match.start - RESTRICTION_WINDOW_WORDS, 0)
        window_end = match.stop + RESTRICTION_WINDOW_WORDS
        boundaries = self._sentences[
            slice(
                *(bisect_left(self._sentences, i) for i in (window_start, window_end))
            )
        ]
        unmatched_spans = (
            span
            for span in pairwise([window_start, *boundaries, window_end])
            if matched_indices.isdisjoint(range(*span))
        )
        sentences = (" ".join(self.words[start:end]) for start, end in unmatched_spans)
        clauses = (
            _RESTRICTION_CLAUSE.search(sentence)
            for sentence in sentences
            if not _COMPLIANCE_CLAUSE.search(sentence)
        )
        return [word for clause in clauses if clause for word in clause[0].split()]


class LicenseScanner:
    """Finds license statements in a text.

    Templates are ranked in groups of similar length, since a long block would mask a short match.
    """

    def __init__(
        self, templates: Sequence[Template], cues: str, min_similarity: float
    ) -> None:
        self.patterns = [
            FuzzyPattern(NormalizedText(template.wording).words)
            for template in templates
        ]
        self._names = [template.license for template in templates]
        self._known = {license_id.lower(): license_id for license_id in self._names}
        self._cues = re.compile(cues, re.IGNORECASE)
        self._min_similarity = min_similarity

        # Find the words common to nearly all licenses' notices. Any other word is distinguishing.
        notices = (
            pair for pair in zip(self._names, self.patterns) if _is_notice(pair[1])
        )
        license_word_pairs = {
            (license_id, word)
            for license_id, pattern in notices
            for word in pattern.words
        }
        license_counts = Counter(word for _, word in license_word_pairs)
        threshold = max(len(self._known) * 3 / 4, 1)
        self._common = {
            word
            for word in license_counts
            if license_counts[word] > threshold and word.isalpha()
        }

        length_buckets: dict[int, dict[int, FuzzyPattern]] = {}
        for template_id, pattern in enumerate(self.patterns):
            length_buckets.setdefault(len(pattern.words).bit_length() // 2, {})[
                template_id
            ] = pattern
        self._rankings = [
            _TemplateRanker(patterns) for patterns in length_buckets.values()
        ]

    def findings(self, raw: str) -> list[Finding]:
        """Return all findings in text order, keeping the best-aligned match where some overlap."""
        text = NormalizedText(raw)
        candidates = [
            (
                len(match.steps) - 2 * _count_matching_words(match),
                template_id,
                match,
                saved_bytes,
            )
            for template_id, block, saved_bytes in self.winners(text)
            for match in self._quotes(self.patterns[template_id], text, block)
        ]
        selected, results, matched_indices = [], [], set()
        for _, template_id, match, saved_bytes in sorted(candidates):
            if matched_indices.isdisjoint(range(match.start, match.stop)):
                matched_indices.update(range(match.start, match.stop))
                selected.append((self._names[template_id], match, saved_bytes))
        for license_id, match, saved_bytes in selected:
            restriction_words = text.riders(match, matched_indices)
            results += (
                _apply_restrictions(finding, restriction_words)
                for finding in self._described(license_id, text, match, saved_bytes)
            )
        return sorted(results, key=lambda finding: finding.start)

    def winners(self, text: NormalizedText) -> Iterator[tuple[int, range, int]]:
        """Yield (template index, word range, bytes saved) for each candidate template and block."""
        cues = [text.word_at(cue.start()) for cue in self._cues.finditer(text.raw)]
        for ranker in self._rankings:
            yield from ranker.winners(text.words, cues)

    def _quotes(
        self, pattern: FuzzyPattern, text: NormalizedText, block: range
    ) -> Iterator[AlignedSpan]:
        n_words = len(pattern.words)
        min_similarity = self._min_similarity
        max_edits = min(
            int(2 * n_words * (1 - min_similarity) / min_similarity), n_words - 1
        )
        block_words = set(text.words[block.start : block.stop])
        missing_words = [word for word in pattern.words if word not in block_words]
        if (
            len(missing_words) > max_edits
            or _is_notice(pattern)
            and not self._common.issuperset(missing_words)
        ):
            return
        for match in pattern.quotes(text.words, block, max_edits):
            differing_words = {step[1:] for step in match.steps if step[0] != "="}
            is_intact = (
                match.steps[0][0] == match.steps[-1][0] == "="
                and differing_words <= self._common
            )
            is_similar = _similarity(match) >= min_similarity and (
                is_intact or not _is_notice(pattern)
            )
            if is_similar and self._cues.search(text.raw, *text.offsets(match)):
                yield match

    def _described(
        self,
        license_id: str,
        text: NormalizedText,
        match: AlignedSpan,
        saved_bytes: int,
    ) -> Iterator[Finding]:
        start, stop = text.offsets(match)
        if license_id == SPDX_TAG.license:
            operand = _FIRST_OPERAND.match(text.raw, stop)
            while operand:
                spdx_id = self._known.get(operand[1].lower(), operand[1])
                yield Finding(spdx_id, *operand.span(1), saved_bytes, 1.0, [], False)
                operand = _NEXT_OPERAND.match(text.raw, operand.end())
            return
        qualifiers = [f"+{word}" for word in text.qualifiers(match)]
        edit_runs = [
            list(run)
            for is_equal, run in groupby(match.steps, lambda s: s[0] == "=")
            if not is_equal
        ]
        differences = [step for run in edit_runs for step in run] + qualifiers
        altered = bool(qualifiers) or any(map(_is_decisive, edit_runs))
        yield Finding(
            license_id,
            start,
            stop,
            saved_bytes,
            _similarity(match),
            differences,
            altered,
        )


class _TemplateRanker:
    def __init__(self, patterns: dict[int, FuzzyPattern]) -> None:
        lengths = [len(pattern.words) for pattern in patterns.values()]
        self._fewest = min(lengths) // 2
        self._reach = max(lengths) * 3 // 2
        hashed_templates = {
            template_id: _hash_words(pattern.words)
            for template_id, pattern in patterns.items()
        }
        make_compressor = partial(
            _build_compressor, room=4 * max(map(len, hashed_templates.values()))
        )
        self._plain = make_compressor(b"")
        self._primed = {
            template_id: make_compressor(hashes)
            for template_id, hashes in hashed_templates.items()
        }
        self._full_gain = {
            template_id: _compressed_size(self._plain, hashes)
            - _compressed_size(self._primed[template_id], hashes)
            for template_id, hashes in hashed_templates.items()
        }

    def winners(
        self, words: list[str], cues: list[int]
    ) -> Iterator[tuple[int, range, int]]:
        """Yield each block's candidate templates in descending order of bytes saved.

        A template qualifies if it reaches at least ``_MIN_GAIN`` of its maximum compression gain.
        """
        for block in self._blocks(len(words), cues):
            data = _hash_words(words[block.start : block.stop])
            baseline_size = _compressed_size(self._plain, data)
            saved_bytes = {
                i: baseline_size - _compressed_size(compressor, data)
                for i, compressor in self._primed.items()
            }
            for template_id in sorted(saved_bytes, key=saved_bytes.get, reverse=True):
                if saved_bytes[template_id] >= _MIN_GAIN * self._full_gain[template_id]:
                    yield template_id, block, saved_bytes[template_id]

    def _blocks(self, n_words: int, cues: list[int]) -> Iterator[range]:
        """Yield a block around each cue that fits the longest template. Nearby cues share one."""
        covered_until = -1
        for cue in cues if n_words >= self._fewest else ():
            if cue > covered_until:
                covered_until = cue + self._reach
                yield range(
                    max(cue - self._reach, 0), min(covered_until + self._reach, n_words)
                )


def _apply_restrictions(finding: Finding, restriction_words: list[str]) -> Finding:
    if not restriction_words or _RESTRICTIVE.search(finding.license):
        return finding
    insertions = [f"+{word}" for word in restriction_words]
    return finding._replace(differences=finding.differences + insertions, altered=True)


def _is_notice(pattern: FuzzyPattern) -> bool:
    return len(pattern.words) <= MAX_NOTICE_WORDS


def _similarity(match: AlignedSpan) -> float:
    return (
        2
        * _count_matching_words(match)
        / (len(match.steps) + _count_matching_words(match))
    )


def _count_matching_words(match: AlignedSpan) -> int:
    return sum(step[0] == "=" for step in match.steps)


def _is_decisive(run: list[str]) -> bool:
    """Return whether a run of edits changes the license terms.

    An inserted number is harmless, since clauses are often numbered.
    """
    edit_length = max(Counter(step[0] for step in run).values())
    decisive_flags = (
        step[1:] in DECISIVE_WORDS | _GPL_VARIANT_WORDS or re.match(r"-\d", step)
        for step in run
    )
    return edit_length > _NAME_WORDS or any(decisive_flags)


def _hash_words(words: Sequence[str]) -> bytes:
    """Encode each word as an 8-byte hash, so that only matching words yield a compression gain."""
    return b"".join(xxhash.xxh64_digest(word.encode()) for word in words)


def _build_compressor(wording: bytes, room: int) -> zstandard.ZstdCompressor:
    padded = _PADDING + wording + _PADDING
    dictionary = zstandard.ZstdCompressionDict(padded, zstandard.DICT_TYPE_RAWCONTENT)
    size_log = max(room.bit_length(), 12)
    params = zstandard.ZstdCompressionParameters.from_level(
        5,
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=size_log + 1,
        hash_log=size_log,
        chain_log=size_log,
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compressed_size(compressor: zstandard.ZstdCompressor, data: bytes) -> int:
    return len(compressor.compress(_PADDING + data + _PADDING))


def _scan_batches(
    batches: Iterable[pa.RecordBatch], **settings
) -> Iterator[pa.RecordBatch]:
    scanner = LicenseScanner(**settings)
    field_types = (
        pa.string(),
        *[pa.int64()] * 3,
        pa.float64(),
        pa.list_(pa.string()),
        pa.bool_(),
    )
    findings_type = pa.list_(pa.struct(zip(Finding._fields, field_types)))
    for batch in slice_batches(batches, _SLAB_BYTES):
        has_cue = pc.match_substring_regex(
            batch["text"], settings["cues"], ignore_case=True
        )
        findings = [
            scanner.findings(text.as_py()) if is_candidate else []
            for text, is_candidate in zip(batch["text"], has_cue.to_pylist())
        ]
        yield batch.drop_columns("text").append_column(
            "findings", pa.array(findings, findings_type)
        )
