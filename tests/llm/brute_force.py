"""Brute-force reference implementations for verifying the training-data operators."""

from __future__ import annotations

import base64
import html
import math
import os
import re
import string
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from inkweave.llm import recipe
from inkweave.llm.bpe import SPLIT_PATTERN

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def text_counts(text):
    """Count words, characters in words, symbols, duplicate lines and words in repeated 8-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    covered = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def top_dot_products(embeddings, query_ids, k):
    """Return each query's top `k` `(query_id, rank, vec_id, score)` from an id-to-vector map."""
    vectors = {
        vec_id: [math.floor(64 * x) for x in vector]
        for vec_id, vector in embeddings.items()
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    n_dims = max(map(len, vectors.values()), default=0)
    matrix = np.array([v + [0] * (n_dims - len(v)) for v in vectors.values()], np.int64)
    hits = []
    for query_id, query in zip(vectors, matrix, strict=True):
        if query_id in query_ids:
            scored = zip((-matrix @ query).tolist(), vectors, strict=True)
            top_k = sorted(pair for pair in scored if pair[1] != query_id)[:k]
            hits += [
                (query_id, rank, other, -dist)
                for rank, (dist, other) in enumerate(top_k, 1)
            ]
    return sorted(hits)


@cache
def rank_encoder(name=recipe.BYTE_BPE_RANKS_FILE):
    lines = map(
        bytes.split, Path(recipe.get_tokenizer_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def token_digests(text):
    ids = rank_encoder().encode_ordinary(text or "")
    joined = " ".join(map(str, ids))
    return len(ids), *(
        sha256(value.encode()).hexdigest() for value in (joined, text or "")
    )


def word_token_ids(texts, name=recipe.WORD_TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(recipe.get_tokenizer_path(name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids + [2] for encoding in encodings]


def token_layout(texts):
    """Return `(doc_id, start, n_tokens, ids_crc32)` rows for an id-to-text map."""
    rows, start, doc_ids = [], 0, sorted(texts)
    for doc_id, ids in zip(
        doc_ids, word_token_ids(map(texts.get, doc_ids)), strict=True
    ):
        rows.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    return rows


def url_parts(url):
    """Return the host, the path, and the name and verdict of the longest matching rule."""
    rest = (url or "").partition("://")[2]
    host, slash, path = re.split("[?#]", rest)[0].partition("/")
    host, path = host.translate(ASCII_LOWERCASE_TABLE), slash + path
    matching_rules = [
        (rule.host + rule.path, rule.verdict)
        for rule in recipe.URL_RULES
        if (host == rule.host or host.endswith("." + rule.host))
        and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def declared_article(page):
    """Extract the headline and paragraph text from a generated page's article element."""
    inner_html = (page or "").partition("<article>")[2].partition("</article>")[0]
    blocks = re.split("</?(?:h1|p|br)>", inner_html.replace("<b>", ""))
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def word_shingles(text):
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return {" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def duplicate_groups(texts):
    """Return `(doc_id, n_shingles, component_id, kept)`, comparing all pairs sharing a shingle."""
    sets = {doc_id: word_shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    parents = {doc_id: doc_id for doc_id in sets}

    def find_root(doc_id):
        while parents[doc_id] != doc_id:
            doc_id = parents[doc_id]
        return doc_id

    for doc_id, shingles in sorted(sets.items()):
        overlaps = Counter()
        for shingle in shingles:
            if postings := inverted_index[shingle]:
                overlaps.update(postings)
            postings.append(doc_id)
        for other, overlap in overlaps.items():
            if 100 * overlap >= 75 * (len(shingles) + len(sets[other]) - overlap):
                low, high = sorted((find_root(doc_id), find_root(other)))
                parents[high] = low
    return sorted((d, len(sets[d]), find_root(d), find_root(d) == d) for d in sets)


def min_cost_repair(
    turns, relabel_cost=2, delete_cost=3, insert_cost=2, truncation_cost=1
):
    """Return `(cost, audit, repaired turns)` for `(role, text, fault)` by exhaustive search."""

    def is_valid_prefix(initials):
        return re.fullmatch("s?(ua)*u?", initials)

    @cache
    def solve(position, initials, n_inserted):
        candidates = []

        def try_edit(edit_code, cost, step, *added):
            next_initials = initials + "".join(role[:1] or "?" for role, _ in added)
            if is_valid_prefix(next_initials):
                collapsed = re.sub("(ua)+", "ua", next_initials)
                rest = solve(position + step, collapsed, 0 if step else n_inserted + 1)
                candidates.append(
                    (cost + rest[0], edit_code + rest[1], added + rest[2])
                )

        if position == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return 0, "", ()
        for role in ("user", "assistant") * (n_inserted < 4):
            try_edit("I", insert_cost, 0, (role, ""))
        for role, text, fault in turns[position : position + 1]:
            try_edit("D", delete_cost, 1)
            if fault not in ("blank", "duplicate"):
                penalty = truncation_cost * (fault == "truncated")
                try_edit("K", penalty, 1, (role, text))
                for new_role in ("user", "assistant"):
                    try_edit("R", relabel_cost + penalty, 1, (new_role, text))
        return min(candidates, default=(math.inf, "", ()))

    for position in reversed(range(len(turns))):
        for initials in ("", "s", "u", "su", "ua", "sua"):
            solve(position, initials, 0)
    return solve(0, "", 0)


def conversation_repair(rows):
    """Return report metrics and repaired turns for one conversation's `(turn, role, text)` rows."""
    rows = sorted(
        (turn is not None, turn, role or "", text or "") for turn, role, text in rows
    )
    turns, seen = [], set()
    for *_, role, text in rows:
        if not split_words(text):
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        else:
            fault = None if split_words(text)[-1][-1] in ".!?" else "truncated"
        turns.append((role, text, fault))
        seen.add((role, text))
    turn_numbers = {row[1] for row in rows} - {None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    faults = [
        sum(t[2] == fault for t in turns)
        for fault in ("blank", "duplicate", "truncated")
    ]
    n_illegal = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    cost, audit, repaired = min_cost_repair(turns)
    digest = sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    return (n_gaps, *faults, n_illegal, cost, audit, digest), repaired


def is_one_edit_apart(word, other):
    longer, shorter = sorted((word, other), key=len, reverse=True)
    if len(longer) == len(shorter):
        return sum(a != b for a, b in zip(longer, shorter, strict=True)) == 1
    prefix_length = len(os.path.commonprefix([longer, shorter]))
    return longer[:prefix_length] + longer[prefix_length + 1 :] == shorter


def spelling_groups(counts):
    """Return `(word, form, root, n, n_near, form_n)`, comparing all words in a word-count map."""
    neighbors = {
        word: [w for w in counts if is_one_edit_apart(word, w)] for word in counts
    }
    forms = {}
    for word, candidates in neighbors.items():
        best = min(candidates, key=lambda w: (-counts[w], w), default=None)
        forms[word] = (
            best if best is not None and counts[best] >= 10 * counts[word] else None
        )

    def find_root(word):
        return word if forms[word] is None else find_root(forms[word])

    return [
        (
            word,
            forms[word],
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(forms[word]),
        )
        for word, n in sorted(counts.items())
    ]


def url_purities(labelled, min_support=5, smoothing=5):
    """Compute the purity of each `(host, segments, bad)` by recursively growing a tree per host."""
    purities = {}

    def count_labels(rows):
        return sum(bad is True for *_, bad in rows), sum(
            bad is not None for *_, bad in rows
        )

    def estimate_purity(rows, prior):
        n_bad, n_labelled = count_labels(rows)
        return (n_bad + smoothing * prior) / (n_labelled + smoothing)

    def merge_branches(branches):
        pooled = sum(branches, [])
        groups = defaultdict(list)
        bad_rate = count_labels(pooled)[0] / max(1, count_labels(pooled)[1])
        for rows in branches:
            n_bad, n = count_labels(rows)
            differs = abs(n_bad - n * bad_rate) > 2.58 * math.sqrt(
                n * bad_rate * (1 - bad_rate)
            )
            groups[differs * np.sign(n_bad - n * bad_rate)].append(rows)
        return (
            [pooled]
            if len(groups) == 1
            else sum(map(merge_branches, groups.values()), [])
        )

    def grow(rows, purity, can_split=True):
        purities.update((row_id, purity) for row_id, *_ in rows)
        if not can_split or len(rows) < min_support or not rows[0][1]:
            return
        while len({rest[0] for _, rest, _ in rows}) == 1 and len(rows[0][1]) > 1:
            rows = [(row_id, rest[1:], bad) for row_id, rest, bad in rows]
        support = Counter(rest[0] for _, rest, _ in rows)
        for is_last in (False, True):
            branches = defaultdict(list)
            for row_id, (segment, *rest), bad in rows:
                if is_last == (not rest):
                    name = segment if support[segment] >= min_support else None
                    branches[name].append((row_id, rest, bad))
            for child in merge_branches(list(branches.values())):
                grow(
                    child,
                    estimate_purity(child, purity),
                    0 < count_labels(rows)[0] < count_labels(rows)[1],
                )

    for host in {row[0] for row in labelled}:
        rows = [
            (i, segments, bad)
            for i, (h, segments, bad) in enumerate(labelled)
            if h == host
        ]
        grow(rows, estimate_purity(rows, estimate_purity(labelled, 0)))
    return [purities[row_id] for row_id in range(len(labelled))]
