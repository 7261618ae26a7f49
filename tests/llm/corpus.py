"""Small test corpora and plain Python reference implementations of the operators.

All texts are synthetic.
"""

import hashlib
import heapq
import random
import re
from collections import Counter

import xxhash
from pyspark.sql.functions import create_map, lit

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two\u00a0words\x1c here\x00",
    "ÀÉÎ İstanbul ΟΔΟΣ straße e\u0301 日本語のテキスト 😀👍🏽",
    "x" * 30_000,
    "again " * 3_000,
]

# Column names that the operators use internally, plus names that need quoting.
CONFLICTING_COLUMNS = (
    "size taken target n_words n_removed ids kept fingerprint component key doc block shard host"
    " place stretch ticket epoch count digest rest c0 _slice _salt"
).split() + ["odd.name", "a b`c"]


def prose(seed, n_words):
    """Generate text from synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    syllables = "ba do ke li mu na po ri sa tu ve an el or ith".split()
    parts, starts_sentence = [], True
    for _ in range(n_words):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 5, 8, 2])[0]
        parts.append((word.capitalize() if starts_sentence else word) + separator)
        starts_sentence = separator[0] == "."
    return "".join(parts).strip()


def documents(spark, rows):
    """Create a multi-partition DataFrame from ``(doc_id, text[, lang, source])`` rows."""
    return create_df(
        spark, DOCUMENTS_SCHEMA, [(*row, "en", "web")[:4] for row in rows]
    ).repartition(3)


def with_conflicting_columns(docs):
    extra = [
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in docs.columns
    ]
    return docs.select("*", *extra, create_map(lit("k"), lit(1)).alias("tags"))


def count_text_shuffles(df, capsys):
    """Count the shuffles of unaggregated documents in a DataFrame's physical plan."""
    df.explain("formatted")
    return len(
        re.findall(r"\) Exchange\nInput .*\b(?:doc|text)#", capsys.readouterr().out)
    )


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def nulls_last(value):
    return (value is None, value)


def deduplicate_passages(rows, width=13):
    """Yield the words of each ``(doc_id, text)`` row, excluding windows seen under a smaller id."""
    min_doc_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: nulls_last(row[0])):
        for window in sliding_windows(words_of(text), width):
            min_doc_ids.setdefault(window, doc_id)
    for doc_id, text in rows:
        words, removed_positions = words_of(text), set()
        for start, window in enumerate(sliding_windows(words, width)):
            if min_doc_ids[window] != doc_id:
                removed_positions.update(range(start, start + width))
        yield [word for pos, word in enumerate(words) if pos not in removed_positions]


def simhash_of(text):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = sliding_windows(words, min(4, len(words))) if words else []
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    majority_bits = ("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes))
    return int("".join(majority_bits) or "0", 2)


def connected_components(fingerprints, radius):
    """Map each distinct fingerprint to the smallest in its component, by comparing all pairs."""
    unvisited, components = set(fingerprints), {}
    for root in sorted(unvisited):
        frontier = [root] if root in unvisited else []
        unvisited.discard(root)
        for node in frontier:
            components[node] = root
            neighbors = {
                fp for fp in unvisited if ((fp ^ node) % 2**64).bit_count() <= radius
            }
            unvisited -= neighbors
            frontier += neighbors
    return components


def base_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = sliding_windows(words, 3)
    counts = Counter(trigrams)
    repeated = {
        pos + i
        for pos, gram in enumerate(trigrams)
        if counts[gram] > 1
        for i in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def find_min_cost_edits(rows, costs=(1, 2, 5, 5)):
    """Repair ``(role, text, fault)`` rows by best-first search; return cost, edits and result."""
    relabel_cost, delete_cost, insert_cost, truncated_cost = costs
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, edits, pos, result = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in result)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (pos, initials[-1:], len(edits)) in visited
        ):
            continue
        visited.add((pos, initials[-1:], len(edits)))
        if pos == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, edits, list(result)
        candidates = [
            (insert_cost, "I", 0, [(role, "")]) for role in ("user", "assistant")
        ]
        for role, text, fault in rows[pos : pos + 1]:
            candidates.append((delete_cost, "D", 1, []))
            if fault in (None, "truncated"):
                penalty = truncated_cost * bool(fault)
                candidates.append((penalty, "K", 1, [(role, text)]))
                candidates += [
                    (penalty + relabel_cost, "R", 1, [(r, text)])
                    for r in ("user", "assistant")
                ]
        for edit_cost, edit, consumed, added in candidates:
            heapq.heappush(
                queue,
                (cost + edit_cost, edits + edit, pos + consumed, (*result, *added)),
            )


def repair_conversation(rows, costs=(1, 2, 5, 5)):
    """Return the report and repaired turns for one conversation's ``(turn, role, text)`` rows."""
    rows = sorted(
        (turn is not None, turn, role or "", text or "") for turn, role, text in rows
    )
    messages, faults = [row[2:] for row in rows], []
    for pos, (role, text) in enumerate(messages):
        checks = {
            "blank": not words_of(text),
            "duplicate": (role, text) in messages[:pos],
            "truncated": not "".join(words_of(text)).endswith((".", "!", "?")),
        }
        faults.append(
            next((fault for fault, detected in checks.items() if detected), None)
        )
    turns = {turn for _, turn, *_ in rows} - {None}
    n_missing = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    n_illegal = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au")
        for a, b in zip(messages, messages[1:])
    )
    cost, edits, result = find_min_cost_edits(
        [(*row, fault) for row, fault in zip(messages, faults)], costs
    )
    digest = hashlib.sha256("\n".join(map(":".join, result)).encode()).hexdigest()
    fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
    return (n_missing, *fault_counts, n_illegal, cost, edits, digest), result
