"""Pure Python reference implementations used to verify operator results."""

from collections import defaultdict
from hashlib import sha256
from os.path import commonprefix


def is_within_one_edit(left, right):
    prefix_len = len(commonprefix([left, right]))
    left = left[prefix_len:]
    right = right[prefix_len:]
    return left != right and (
        left[1:] == right[1:] or left[1:] == right or left == right[1:]
    )


def find_variants(counts):
    """Yield each word's preferred form, root and counts.

    Uses a symmetric delete index: words one edit apart share a deletion, or one is a deletion of the other.
    """
    deletion_index = defaultdict(set)
    neighbors = {word: set() for word in counts}
    for word in counts:
        for position in range(len(word) + 1):
            deletion_index[word[:position] + word[position + 1 :]].add(word)
    for words in deletion_index.values():
        for word in words:
            neighbors[word].update(
                other for other in words if is_within_one_edit(word, other)
            )
    top_neighbors = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    forms = {
        word: form
        for word, form in top_neighbors.items()
        if counts[form] >= 2 * counts[word]
    }
    for word, count in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        yield word, forms.get(word), root, count, len(neighbors[word]), counts.get(
            forms.get(word)
        )


def group_conversations(rows):
    """Map each non-null conversation ID to its (role, text) pairs in turn order."""
    conversations = defaultdict(list)
    normalized = (
        (turn is not None, turn or 0, role or "", text or "", conv_id)
        for conv_id, turn, role, text in rows
    )
    for _, _, role, text, conv_id in sorted(
        row for row in normalized if row[-1] is not None
    ):
        conversations[conv_id].append((role, text))
    return dict(conversations)


def build_reference_trie(conversations):
    """Yield each trie node's statistics and a checksum of the IDs of the conversations that end at it."""
    members = defaultdict(list)
    children = defaultdict(list)
    subtree_totals = {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for prefix in sorted(members, key=len, reverse=True):
        conv_ids, child_totals = members[prefix], [
            subtree_totals[child] for child in children[prefix]
        ]
        saved_tokens = (
            (len(conv_ids) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        )
        subtree_totals[prefix] = sum(
            leaves for leaves, _ in child_totals
        ) or 1, saved_tokens + sum(tokens for _, tokens in child_totals)
        children[prefix[:-1]].append(prefix)
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        )
        parent = members[prefix[:-1]][0] if prefix else None
        yield conv_ids[0], len(prefix), parent, len(conv_ids), len(
            child_totals
        ), *subtree_totals[prefix], sha256(terminal_ids.encode()).hexdigest()
