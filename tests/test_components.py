"""Connected components, checked against a plain search, and the work they take."""

from __future__ import annotations

import random
import uuid

from dimflow.operators.components import connected_components

LINKS = "a long, b long"


def _searched(links):
    """(node, smallest node reachable), found by following links one by one."""
    near = {}
    for a, b in links:
        if a is not None and b is not None:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        left = [start]
        while left:
            node = left.pop()
            if node not in found:
                found[node] = start
                left.extend(near[node])
    return sorted(found.items())


def test_components_equal_a_plain_search(spark):
    draw = random.Random(5)
    chain = [(i, i + 1) for i in range(1000, 1040)]
    shuffled = draw.sample(range(2000, 2040), 40)
    scattered = [(draw.randrange(3000, 3300), draw.randrange(3000, 3300)) for _ in range(160)]
    star = [(4999, i) for i in range(4900, 4960)]  # its centre isn't its smallest node
    odd = [(7, 7), (8, 9), (9, 8), (8, 9), (None, 8), (10, None), (None, None), (-5, 9)]
    for links in (chain + list(zip(shuffled, shuffled[1:])) + scattered + star + odd, odd[:1], []):
        rows = connected_components(spark.createDataFrame(links, LINKS)).collect()
        assert sorted(map(tuple, rows)) == _searched(links)


def test_links_to_the_smallest_node_take_few_tasks(spark):
    """Tasks leave shuffle files and log entries, however few rows they have."""
    links = spark.createDataFrame([(g * 100 + i, g * 100) for g in range(20) for i in range(1, 30)], LINKS)
    context, group = spark.sparkContext, uuid.uuid4().hex
    coalesced = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesced, "false")
    context.setJobGroup(group, "components")
    try:
        assert connected_components(links).count() == 600
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.unset(coalesced)
    tracker = context.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds}
    tasks = sum(info.numCompletedTasks for s in stages if (info := tracker.getStageInfo(s)))
    assert 0 < tasks <= 60
