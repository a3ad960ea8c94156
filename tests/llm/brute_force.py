"""Brute-force reference implementations of the corpus operators, for small inputs only."""

import hashlib
import heapq
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def runs(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def quality_measures(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = runs(tokens, 8)
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(tokens) < 20 or 100 * len(repeated) > 30 * len(tokens),
    )


def _find_spans(text, rules):
    spans = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if is_valid(match)
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def secret_spans(text):
    names = "password|passwd|secret|token|api_?key"
    assignment_pattern = rf"""(?i)({names})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, lambda match: len(match[2]) >= 6),
        ("access", "AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
        ("hex", "[0-9a-f]+", lambda match: len(match[0]) >= 24),
    ]
    return _find_spans(text, rules)


def personal_spans(text):
    def extract_digits(match):
        return [int(char) for char in match[0] if char.isdigit()]

    def is_card(match):
        from_right = extract_digits(match)[::-1]
        total = sum(from_right[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in from_right[1::2]
        )
        return 14 <= len(from_right) <= 19 and total % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match[0].split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    ]
    return _find_spans(text, rules if "@" in (text or "") else rules[1:])


def index_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )


def measure_contamination(docs, items, width=10):
    """Return each document's ID, word count, matched word count and matched benchmark item IDs."""
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        if tokens := index_words(text):
            for ngram in runs(tokens, min(width, len(tokens))):
                items_by_ngram[ngram].add(item_id)
    lengths = set(map(len, items_by_ngram))
    result = []
    for doc_id, text in docs:
        tokens = index_words(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start, ngram in enumerate(runs(tokens, length)):
                if ngram in items_by_ngram:
                    hit_positions.update(range(start, start + length))
                    item_ids |= items_by_ngram[ngram]
        result.append(
            (
                doc_id,
                len(tokens),
                len(hit_positions),
                sorted(map(str, item_ids - {None})),
            )
        )
    return result


def shingle_set(text, width):
    tokens = words((text or "").translate(ASCII_LOWERCASE_MAP))
    return set(runs(tokens, min(width, len(tokens)))) if tokens else set()


def lowest_reachable(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def find_near_duplicates(docs, width):
    """Return each document's ID, shingle count, component and whether deduplication keeps it."""
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in docs}

    def is_similar(left, right):
        smaller = min(len(left), len(right))
        total = len(left) + len(right)
        return 9 * smaller >= 4 * total > 0 and 9 * len(left & right) >= 4 * total

    edges = [
        pair
        for pair in combinations(shingles, 2)
        if is_similar(*map(shingles.get, pair))
    ]
    components = lowest_reachable(shingles, edges)
    return [
        (key, len(shingles[key]), components[key], key == components[key])
        for key, _ in docs
    ]


def apply_fill_in_middle(doc_id, text):
    """Return the unit count, FIM format, prefix length, middle length and output text."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(
        f"1:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    if draws[3] % 100 < 20:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


def validate_turns(rows):
    """Sort a conversation's (turn, role, text) rows and tag each with its first failed check."""
    ordered = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    validated, seen = [], set()
    for turn, role, text in ordered:
        content, error = "".join(words(text)), None
        if not content:
            error = "blank"
        elif (role, text) in seen:
            error = "duplicate"
        elif content[-1] not in ".!?":
            error = "truncated"
        seen.add((role, text))
        validated.append((turn, role or "", text, error))
    return validated


def find_min_cost_repair(rows, rerole=3, delete=4, insert=3, truncated=3):
    """Return (cost, audit, turns) by uniform-cost search over edits, breaking ties by audit."""
    heap = [(0, "", 0, ())]
    visited = set()
    roles = ("user", "assistant")
    while True:
        cost, audit, consumed, turns = heapq.heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in turns)
        if consumed == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, list(turns)
        # A later path to the same position and role can only be better if its audit length differs.
        state = consumed, initials[-1:], len(audit)
        if state in visited or not re.fullmatch("s?(ua)*u?", initials):
            continue
        visited.add(state)
        edits = [(insert, "I", 0, [(role, "")]) for role in roles]
        for _, original_role, text, error in rows[consumed : consumed + 1]:
            edits.append((delete, "D", 1, []))
            if error in (None, "truncated"):
                penalty = truncated if error else 0
                edits.append((penalty, "K", 1, [(original_role, text)]))
                edits += [(penalty + rerole, "R", 1, [(role, text)]) for role in roles]
        for edit_cost, op, step, added in edits:
            heapq.heappush(
                heap, (cost + edit_cost, audit + op, consumed + step, (*turns, *added))
            )


def repair_report(rows, **costs):
    """Return one conversation's error counts, repair cost, audit string and repaired-text hash."""
    rows = validate_turns(rows)
    turn_numbers = {turn for turn, *_ in rows} - {None}
    error_counts = Counter(error for *_, error in rows)
    transitions = [prev[1][:1] + curr[1][:1] for prev, curr in zip(rows, rows[1:])]
    cost, audit, turns = find_min_cost_repair(rows, **costs)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *[error_counts[name] for name in ("blank", "duplicate", "truncated")],
        sum(transition not in ("su", "ua", "au") for transition in transitions),
        cost,
        audit,
        hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest(),
    )
