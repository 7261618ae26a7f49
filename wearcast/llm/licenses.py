"""Detect each file's licence from its own notice, falling back to the nearest licence file.

Headers, notices and licence files are matched to templates by cosine similarity of sparse TF-IDF
vectors, in a map over the files. Inheritance joins distinct folders to their ancestors, so a large
repository or folder is never collected in one place.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
)

from wearcast.llm.batches import map_rows, broadcast_object
from wearcast.llm.license_texts import PROPRIETARY, TEMPLATES
from wearcast.llm.license_wording import (
    RESTRICTION,
    Passage,
    SegmentedText,
    has_grant,
    tokenize,
)
from wearcast.llm.text import null_to_empty, utf8
from wearcast.operators.joins import lookup
from wearcast.session import materialize
from wearcast.validation import InputError, require_columns

UNKNOWN = "NOASSERTION"
AND = " AND "
MIN_COSINE = 0.7
MAX_TEMPLATE_CHARS = 8 * 2**20

# Shorter templates only name a licence, and that name may also appear in other licences' texts.
MIN_NOTICE_WORDS = 20

_FAMILY = (
    r"(mit|isc|bsd|apache|[al]?gpl|mpl|epl|psf|zlib|cc0|lesser|lib)(-?v?\d(\.\d)?)?"
)
LICENSE_FILE = (
    rf"(?i)(^|/)({_FAMILY}[-_])?(un)?(licen[sc]e|copying)\d?([-_][\w-]+(\.\d+)*)?"
    rf"(\.{_FAMILY})?(\.(txt|md|rst))?$"
)

_OPERAND = rb"\(*\w+(?:[.-]\w+)*\+?\)*"
_SPDX_TAG = re.compile(
    rb"SPDX-License-Identifier: *(%b(?: (?:AND|OR|WITH) %b)*)" % (_OPERAND, _OPERAND)
)


class _Match(NamedTuple):
    name: str
    template: int
    cosine: float
    passage: Passage


def _term_counts(tokens: Sequence[bytes]) -> Counter:
    """Count unigrams and bigrams. Bigrams distinguish licence versions and variants."""
    return Counter([*tokens, *map(b" ".join, pairwise(tokens))])


def _normalize_tokens(tokens: Iterable[bytes]) -> set[bytes]:
    """Return the distinct tokens, normalizing versions such as 2.0 to 2."""
    return {token.removesuffix(b".0") for token in tokens}


def _marks(name: str, tokens: Sequence[bytes]) -> set[bytes]:
    """Return the words and versions in a licence identifier that also occur in its template."""
    name_tokens = [token for token in tokenize(name.encode()) if not token.isdigit()]
    return _normalize_tokens(name_tokens) & _normalize_tokens(tokens)


def _extract_spdx_expression(text: bytes) -> str | None:
    """Return the first SPDX tag's expression, without -only, -or-later or +, as in templates."""
    match = _SPDX_TAG.search(text)
    return match and re.sub(r"-only\b|-or-later\b|\+", "", match[1].decode())


class TemplateIndex:
    """An inverted index of the L2-normalized TF-IDF vectors of ``(licence, text)`` templates.

    IDF is computed over the licences, so a file's result doesn't depend on which other files are
    scanned. Out-of-vocabulary terms get the highest IDF and lower the cosine similarity.
    """

    def __init__(self, templates: Sequence[tuple[str, str]] = TEMPLATES):
        if not 0 < sum(len(text) for _, text in templates) <= MAX_TEMPLATE_CHARS:
            raise InputError(
                f"Templates must have 1 to {MAX_TEMPLATE_CHARS:,} characters in all"
            )
        self._licenses = [name for name, _ in templates]
        tokenized = [tokenize(text.encode()) for _, text in templates]
        self._longest = max(map(len, tokenized))
        counts = list(map(_term_counts, tokenized))
        occurrences = {
            (term, name)
            for name, terms in zip(self._licenses, counts)
            for term in terms
        }
        self._unseen = 1 + math.log(1 + len(set(self._licenses)))
        doc_freq = Counter(term for term, _ in occurrences)
        self._rarity = {
            term: self._unseen - math.log(1 + n) for term, n in doc_freq.items()
        }

        vectors = list(map(self._weights, counts))
        self._norms = np.array([math.hypot(*vector.values()) for vector in vectors])
        postings = defaultdict(list)
        for template_id, vector in enumerate(vectors):
            for term, weight in vector.items():
                postings[term].append((template_id, weight / self._norms[template_id]))
        self._postings = {
            term: [*map(np.array, zip(*pairs))] for term, pairs in postings.items()
        }
        self._marks = list(map(_marks, self._licenses, tokenized))
        self._is_notice = [len(tokens) >= MIN_NOTICE_WORDS for tokens in tokenized]
        self._restricts = [
            bool(RESTRICTION.search(text.encode())) for _, text in templates
        ]

        # Add each term's squared weight to its highest-IDF word (row 0) and its lowest (row 1).
        masses = defaultdict(lambda: np.zeros((2, len(templates))))
        for term, (template_ids, weights) in self._postings.items():
            for row, select in enumerate((max, min)):
                masses[select(term.split(), key=self._rarity.get)][
                    row, template_ids
                ] += (weights**2)
        self._masses = dict(masses)

        self._name_words = defaultdict(set)
        for name, tokens, is_notice in zip(self._licenses, tokenized, self._is_notice):
            self._name_words[name] |= set() if is_notice else _normalize_tokens(tokens)
        license_counts = Counter(
            word for words in self._name_words.values() for word in words
        )
        self._telling = {
            word for word, n in license_counts.items() if 2 * n <= len(self._name_words)
        }

    def _weights(self, counts: Counter) -> dict[bytes, float]:
        idf, default_idf = self._rarity, self._unseen
        return {
            term: (1 + math.log(n)) * idf.get(term, default_idf)
            for term, n in counts.items()
        }

    def cosines(self, tokens: Sequence[bytes]) -> np.ndarray:
        """Compute a passage's cosine similarity to each template from its terms' postings."""
        vector = self._weights(_term_counts(tokens))
        dot_products = np.zeros(len(self._licenses))
        for term, weight in vector.items():
            if term in self._postings:
                template_ids, weights = self._postings[term]
                dot_products[template_ids] += weight * weights
        return dot_products / (math.hypot(*vector.values()) or 1)

    def can_match(self, tokens: Sequence[bytes], min_cosine: float) -> bool:
        """Return False only if no passage of these tokens can match a template at ``min_cosine``.

        The similarity is at most the norm of the template vector restricted to the passage's terms.
        """
        words = set(tokens)
        bounds = sum(
            map(self._masses.get, words.intersection(self._masses)), np.zeros((2, 1))
        )
        candidates = np.flatnonzero(bounds.min(axis=0) >= min_cosine**2 - 1e-9)
        words = _normalize_tokens(words) if len(candidates) else words
        return any(self._marks[template_id] <= words for template_id in candidates)

    def _fits(self, template_id: int, passage: Passage, doc: SegmentedText) -> bool:
        """Return whether a passage states the template's licence, not a similarly worded one.

        The licence's name and version are required, as they barely affect the similarity. A short
        statement must also have no word from another licence's name and no ambiguous sentence.
        """
        words = _normalize_tokens(passage.tokens)
        name = self._licenses[template_id]
        has_name = self._marks[template_id] <= words
        if self._is_notice[template_id] or name == PROPRIETARY:
            return has_name
        is_unambiguous = self._restricts[template_id] or not doc.is_doubtful(passage)
        return (
            has_name
            and is_unambiguous
            and words & self._telling <= self._name_words[name]
        )

    def _matches(
        self, doc: SegmentedText, include_full_text: bool, min_cosine: float
    ) -> list[_Match]:
        """Return each passage's best valid template match, by descending matched weight."""
        matches = []
        for passage in doc.passages(self._longest, include_full_text):
            if self.can_match(passage.tokens, min_cosine):
                scores = np.minimum(self.cosines(passage.tokens), 1)
                candidates = np.flatnonzero(scores >= min_cosine)
                if valid_ids := [i for i in candidates if self._fits(i, passage, doc)]:
                    best = max(valid_ids, key=scores.__getitem__)
                    matches.append(
                        _Match(self._licenses[best], best, float(scores[best]), passage)
                    )
        return sorted(matches, key=self._weakness)

    def _weakness(self, match: _Match) -> tuple[float, int]:
        return -match.cosine * self._norms[match.template], match.template

    def _stated(
        self, matches: list[_Match], covered: bytearray, with_grants: bool
    ) -> list[_Match]:
        """Select non-overlapping notices and grants, best first, and mark them in ``covered``."""
        selected = []
        for match in matches:
            start, end, _, grant = match.passage
            is_eligible = (
                self._is_notice[match.template] or with_grants and grant is not None
            )
            if is_eligible and 1 not in covered[start:end]:
                selected.append(match)
                start = start if grant is None else min(start, grant)
                covered[start:end] = b"\1" * (end - start)
        return selected

    def match(self, text: bytes, is_license_file: bool, min_cosine: float) -> tuple:
        """Return a text's licence expression and its top match's similarity, or ``(None, None)``.

        Full notices and the text's own grants are combined with AND. A grant that is unrecognized,
        negated, restricted or about another work yields NOASSERTION. If there are none of these,
        "all rights reserved" takes precedence over a bare licence name; in a licence file the order
        is reversed. Outside licence files, an SPDX tag is exact and overrides all but notices.
        """
        tag = None if is_license_file else _extract_spdx_expression(text)
        if not (tag or has_grant(text) or self.can_match(tokenize(text), min_cosine)):
            return None, None
        doc = SegmentedText(text)
        covered = bytearray(len(text))
        matches = self._matches(doc, is_license_file, min_cosine)
        named_matches = [match for match in matches if match.name != PROPRIETARY]
        selected = self._stated(named_matches, covered, with_grants=not tag)
        names = {match.name for match in selected}
        if tag:
            extra_names = names.difference(re.split("[ ()]", tag))
            names = {f"({tag})" if extra_names and " OR " in tag else tag, *extra_names}
        # A full licence text mentions many grants, and may name the licence only in its title.
        elif not (
            is_license_file and named_matches or all(covered[pos] for pos in doc.grants)
        ):
            names.add(UNKNOWN)
        if matches and not names:
            selected = [
                max(matches, key=lambda m: (m.name != PROPRIETARY) == is_license_file)
            ]
            names = {selected[0].name}
        return AND.join(sorted(names)) or None, selected[0].cosine if selected else None


def _folder(path_col: str) -> Column:
    """Split a file path into an array of folder names, starting from the root."""
    names = split(regexp_replace(null_to_empty(path_col), "[^/]*$", ""), "/")
    return F.filter(names, lambda name: ~name.isin("", "."))


def inherit_licenses(scanned: DataFrame) -> DataFrame:
    """Add the ``inherited`` licence and its ``license_folder`` for each ``(repo, path)``.

    A file inherits from the nearest enclosing folder that contains a licence file, as flagged by
    ``is_license_file``. If there are several, their ``own_license`` values are combined with AND.
    """

    def build_key(folder: Column) -> Column:
        return struct(col("repo").alias("repo"), folder.alias("folder")).alias("place")

    keyed = scanned.withColumn(
        "place", when(col("path").isNotNull(), build_key(_folder("path")))
    )
    name = explode(split(coalesce("own_license", lit(UNKNOWN)), AND)).alias("name")
    names = array_join(sort_array(collect_set("name")), AND).alias("inherited")
    declared = (
        keyed.filter("is_license_file")
        .select("place", name)
        .groupBy("place")
        .agg(names)
    )

    folders = (
        keyed.filter("place IS NOT NULL").select(col("place").alias("own")).distinct()
    )
    depths = explode(sequence(lit(0), size("own.folder"))).alias("depth")
    ancestors = folders.select("own", "own.repo", depths).select(
        "own", "depth", build_key(F.slice("own.folder", 1, col("depth")))
    )
    license_folder = array_join("place.folder", "/").alias("license_folder")
    nearest_licenses = (
        lookup(ancestors, declared, ["place"])
        .groupBy(col("own").alias("place"))
        .agg(F.max(struct("depth", "inherited", license_folder)).alias("found"))
        .select("place", "found.inherited", "found.license_folder")
    )
    return lookup(keyed, nearest_licenses, ["place"], "left").drop("place")


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Return the ``license`` of each ``(doc_id, repo, path, text)`` row, with supporting evidence.

    ``own_license`` and ``cosine`` come from the file's full text, wherever the notice appears, and
    take precedence over the ``inherited`` licence. A file with an unrecognized licence gets
    NOASSERTION instead of inheriting, and a licence file that matches no template propagates
    NOASSERTION. Files that neither declare nor inherit a licence get null.

    A null text declares no licence, a null path inherits none, and a null repo is treated as a
    separate repository. Ties between templates go to the first. Duplicate rows are preserved, extra
    columns are ignored, and empty input returns an empty DataFrame.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    require_columns(files, ["doc_id", "repo", "path", "text"], "the files")
    index = broadcast_object(files, TemplateIndex(templates))

    def match_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *metadata, is_license_file, text in rows:
            yield *metadata, is_license_file, *index.value.match(
                text, is_license_file, min_cosine
            )

    is_license_file = null_to_empty("path").rlike(LICENSE_FILE)
    scanned = map_rows(
        files.select(
            "doc_id", col("repo").cast("string"), "path", is_license_file, utf8("text")
        ),
        match_rows,
        "doc_id bigint, repo string, path string, is_license_file boolean, own_license string,"
        " cosine double",
    )
    return inherit_licenses(materialize(scanned)).select(
        "doc_id",
        "repo",
        "path",
        coalesce("own_license", "inherited").alias("license"),
        "own_license",
        "cosine",
        "inherited",
        "license_folder",
    )
