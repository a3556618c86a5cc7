"""Reference implementation of the prefix trie, built directly from the reconstructed conversations."""

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping


def reference_trie(
    turns: Iterable[tuple], forks: Mapping[int, tuple[int | None, int]]
) -> Counter:
    """Return the expected report rows for turns (`conv_id`, `turn`, `role`, `text`) and forks (`base_id`, `n_replaced`)."""
    turns_by_conv = defaultdict(list)
    normalized_turns = (
        (conv_id, turn is not None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in turns
    )
    for conv_id, *_, role, text in sorted(
        row for row in normalized_turns if row[0] is not None
    ):
        turns_by_conv[conv_id].append((role, text))

    ids_by_prefix = defaultdict(list)
    ids_by_end_node = defaultdict(list)
    for conv_id, conv_turns in turns_by_conv.items():
        base_id, n_replaced = forks.get(conv_id, (None, 0))
        rebuilt_turns = tuple(
            turns_by_conv.get(base_id, [])[:n_replaced] + conv_turns[n_replaced:]
        )
        ids_by_end_node[rebuilt_turns].append(conv_id)
        for depth in range(len(rebuilt_turns) + 1):
            ids_by_prefix[rebuilt_turns[:depth]].append(conv_id)

    n_children = Counter()
    n_leaves = Counter()
    n_saved_words = Counter()
    rows = Counter()
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        parent, conv_ids = node[:-1], ids_by_prefix[node]
        n_leaves[node] += not n_children[node]
        if node:
            n_saved_words[node] += (len(conv_ids) - 1) * len(
                node[-1][1].encode().split()
            )
            n_children[parent] += 1
            n_leaves[parent] += n_leaves[node]
            n_saved_words[parent] += n_saved_words[node]
        digest = hashlib.sha256(
            ",".join(map(str, sorted(ids_by_end_node[node]))).encode()
        ).hexdigest()
        node_stats = (
            len(conv_ids),
            n_children[node],
            n_leaves[node],
            n_saved_words[node],
        )
        rows[
            min(conv_ids),
            len(node),
            min(ids_by_prefix[parent]) if node else None,
            *node_stats,
            digest,
        ] += 1
    return rows
