"""Graph algorithms on the co-inventor network, where an edge joins inventors who share a patent.

Teams of every size are included, but the pairs within a large team are never enumerated. The
algorithms are iterative, so they run eagerly and write intermediate results to the shared scratch
directory.
"""

from patentloom.operators.network.communities import research_communities
from patentloom.operators.network.components import inventor_networks
from patentloom.operators.network.distance import collaboration_distance
from patentloom.operators.network.influence import inventor_influence

__all__ = [
    "collaboration_distance",
    "inventor_influence",
    "inventor_networks",
    "research_communities",
]
