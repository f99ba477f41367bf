"""Plain versions that operators are compared with."""


def components_of_all_pairs(ids, linked, links=None):
    """Smallest id that links reach from each id: the given ``links``, or all pairs for which ``linked`` holds."""
    ids = list(ids)
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    if links is None:
        links = ((a, b) for i, a in enumerate(ids) for b in ids[i + 1 :] if linked(a, b))
    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {i: find(i) for i in ids}
