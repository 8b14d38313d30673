"""Greedy longest-match token counts by a linear automaton over a vocabulary trie.

Each trie node has a failure link: the node of what is left after the longest tokens
at the front of its string are taken off, with the number of tokens popped on the
way.  Reading a word never steps back and never builds pieces; counts add up along
the links.  All distinct words of a chunk walk the automaton side by side; the few that
are much longer than the others finish one by one.
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyspark.llm.arrays import binary_rows, offsets_of, sum_rows, text_chunks, word_bounds


# Below so many words, a step for all at once costs more than one for each.
FEW_WORDS = 16


@dataclass(frozen=True)
class Automaton:
    edges: np.ndarray    # sorted node * 256 + byte
    targets: np.ndarray
    fail: np.ndarray     # -1 where no token begins the node's string
    popped: np.ndarray

    def step(self, nodes: np.ndarray, letters: np.ndarray) -> np.ndarray:
        wanted = nodes.astype(np.int64) * 256 + letters
        at = np.minimum(np.searchsorted(self.edges, wanted), len(self.edges) - 1)
        return np.where(self.edges[at] == wanted, self.targets[at], -1)

    @cached_property
    def lists(self) -> tuple[dict[int, int], list[int], list[int]]:
        return dict(zip(self.edges.tolist(), self.targets.tolist())), self.fail.tolist(), self.popped.tolist()

    def walk(self, node: int, count: int, letters: bytes) -> tuple[int, int]:
        """Node and count after more letters of one word; count -1 if it can't be spelt."""
        edges, fail, popped = self.lists
        for letter in letters:
            while (to := edges.get(node << 8 | letter, -1)) < 0:
                count += popped[node]
                node = fail[node]
                if node < 0:
                    return 0, -1
            node = to
        return node, count


def build_automaton(tokens: list[bytes]) -> Automaton:
    """The trie of the tokens with failure links and popped-token counts."""
    children: list[dict[int, int]] = [{}]
    final = [False]
    for token in filter(None, tokens):
        node = 0
        for letter in token:
            if letter not in children[node]:
                children[node][letter] = len(children)
                children.append({})
                final.append(False)
            node = children[node][letter]
        final[node] = True
    fail, popped = [-1] * len(children), [0] * len(children)
    waiting = deque([0])
    while waiting:
        parent = waiting.popleft()
        for letter, node in children[parent].items():
            waiting.append(node)
            if final[node]:
                fail[node], popped[node] = 0, 1
                continue
            link, count = fail[parent], popped[parent]
            while link >= 0 and letter not in children[link]:
                count += popped[link]
                link = fail[link]
            if link >= 0:
                fail[node], popped[node] = children[link][letter], count
    edges = sorted((n * 256 + c, t) for n, own in enumerate(children) for c, t in own.items())
    keys, targets = np.array(edges, np.int64).reshape(-1, 2).T
    return Automaton(keys.copy(), targets.copy(), np.array(fail), np.array(popped))


def count_pieces(data: np.ndarray, offsets: np.ndarray, automaton: Automaton) -> np.ndarray:
    """Tokens of each word; a word that the vocabulary cannot spell counts as one."""
    lengths = np.diff(offsets)
    counts, node = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    live = order[lengths[order] > 0]
    position = 0
    while len(live) > FEW_WORDS:
        letters = data[offsets[live] + position]
        walking = np.arange(len(live))
        while len(walking):
            words = live[walking]
            to = automaton.step(node[words], letters[walking])
            node[words[to >= 0]] = to[to >= 0]
            walking = walking[to < 0]
            words = live[walking]
            counts[words] += automaton.popped[node[words]]
            node[words] = automaton.fail[node[words]]
            lost = node[words] < 0
            counts[words[lost]] = -1
            walking = walking[~lost]
        position += 1
        live = live[(counts[live] >= 0) & (lengths[live] > position)]
    for word in live.tolist():
        left = data[offsets[word] + position:offsets[word + 1]].tobytes()
        node[word], counts[word] = automaton.walk(int(node[word]), int(counts[word]), left)
    rest = np.flatnonzero((counts >= 0) & (node > 0))
    while len(rest):
        counts[rest] += automaton.popped[node[rest]]
        node[rest] = automaton.fail[node[rest]]
        counts[rest[node[rest] < 0]] = -1
        rest = rest[node[rest] > 0]
    return np.where(counts < 0, 1, counts)


def token_counts(documents: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Words and greedy longest-match tokens of every whole text.

    A word is matched with one space before it, as byte-level vocabularies spell it.
    Null and empty texts count 0, repeated rows repeat, and extra columns are ignored.  Returns doc_id, n_words and n_tokens.
    """
    shared = documents.sparkSession.sparkContext.broadcast(build_automaton(tokens))

    def count(batches):
        for batch in batches:
            for rows, data, offsets in text_chunks(batch):
                starts, ends, words = word_bounds(data, offsets)
                lengths = ends - starts + 1
                bounds = offsets_of(lengths)
                spaced = np.full(bounds[-1], 32, np.uint8)
                inside = np.ones(bounds[-1], bool)
                inside[bounds[:-1]] = False
                spaced[inside] = data[np.repeat(starts - offsets_of(ends - starts)[:-1], ends - starts)
                                      + np.arange((ends - starts).sum())]
                coded = binary_rows(spaced, bounds).dictionary_encode()
                distinct = coded.dictionary
                own = np.frombuffer(distinct.buffers()[1], np.int64)[:len(distinct) + 1]
                letters = distinct.buffers()[2]
                letters = np.frombuffer(letters, np.uint8) if letters is not None else np.zeros(0, np.uint8)
                pieces = count_pieces(letters, own, shared.value)[coded.indices.to_numpy()]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.diff(words)), pa.array(sum_rows(pieces, words))],
                    ["doc_id", "n_words", "n_tokens"])

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")
