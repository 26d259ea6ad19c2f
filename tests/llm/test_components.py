"""Connected components against a plain search, with a node that most others are linked to."""

import random

from benefit_audit.llm import components


def test_components_of_hubs_chains_and_repeated_links(spark):
    draw = random.Random(3)
    links = [(500, n) for n in range(501, 900)] + [(n, n + 1) for n in range(40)]
    links += [(draw.randint(1000, 1400), draw.randint(1000, 1400)) for _ in range(150)]
    links += links[:50] + [(b, a) for a, b in links[50:90]]
    least = {n: n for link in links for n in link if link[0] != link[1]}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if a != b and least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    odd = [(None, 3), (4, None), (None, None)]
    found = components.connected_components(spark.createDataFrame(links + odd, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == sorted(least.items())
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
