"""In-memory reference implementations of the jobs, in plain Python and NumPy."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from functools import cached_property
from itertools import combinations

import numpy as np

from tests.support import load


class Corpus:
    """The cleaned tag lists of a data folder, with the counts used in test assertions."""

    def __init__(self, rows):
        self.rows = rows
        self.lists = [row["tags"] for row in rows]
        self.counts = Counter(tag for tags in self.lists for tag in tags)
        self.ranking = sorted(self.counts, key=lambda tag: (-self.counts[tag], tag))
        self.holders = Counter(tag for tags in self.lists for tag in set(tags))

    @classmethod
    def read(cls, folder):
        stop_tags = {row["tag"].lower() for row in load(folder, "stop_tags")}
        rows = load(folder, "articles")
        for row in rows:
            row["tags"] = [
                t
                for t in row["tags"] or []
                if t is not None and t.lower() not in stop_tags
            ]
        return cls([row for row in rows if len(row["tags"]) >= 2])

    @cached_property
    def links(self):
        graph = defaultdict(Counter)
        for tags in self.lists:
            for a, b in combinations(set(tags), 2):
                graph[a][b] += 1
                graph[b][a] += 1
        return dict(graph)

    def together(self, a, b):
        return self.links.get(a, Counter())[b]

    def associated(self, a, b):
        return self.together(a, b) * len(self.lists) > self.holders[a] * self.holders[b]

    def cohesion(self, clusters):
        """Return the ratio of mean intra-cluster to mean inter-cluster tag co-occurrence."""
        cooccurrences = defaultdict(list)
        for a, b in combinations(clusters, 2):
            cooccurrences[clusters[a] == clusters[b]].append(self.together(a, b))
        return np.mean(cooccurrences[True]) / np.mean(cooccurrences[False])


def parse_day(text):
    try:
        timestamp = datetime.strptime(text or "", "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None
    return timestamp.date() if f"{timestamp.isoformat()}Z" == text else None


def normalize_vector(vector):
    return np.array(vector) / (np.linalg.norm(vector) or 1)


def load_unit_vectors(folder):
    rows = [
        (r["tag"], np.array(r["vector"], float))
        for r in load(folder, "pretrained_vectors")
    ]
    return {
        tag: normalize_vector(v)
        for tag, v in rows
        if v.shape == (50,) and np.isfinite(v).all()
    }


def find_nearest_tags(tag, vectors, k):
    candidates = (other for other in vectors if other != tag)
    return sorted(
        candidates, key=lambda other: (-round(vectors[tag] @ vectors[other], 9), other)
    )[:k]


def cluster_distances(clusters, vectors):
    """Return each tag's distance to every cluster centroid."""
    centroids = {
        cluster_id: np.mean(
            [vectors[tag] for tag in clusters if clusters[tag] == cluster_id], axis=0
        )
        for cluster_id in set(clusters.values())
    }
    return {
        t: {n: np.linalg.norm(vectors[t] - c) for n, c in centroids.items()}
        for t in clusters
    }


def is_converged(clusters, vectors):
    distances = cluster_distances(clusters, vectors)
    return all(
        dists[clusters[tag]] <= min(dists.values()) + 1e-9
        for tag, dists in distances.items()
    )


def silhouette(clusters, vectors):
    points = np.array([vectors[tag] for tag in clusters])
    labels = np.array(list(clusters.values()))
    scores = []
    for point, label in zip(points, labels):
        squared_dists = ((points - point) ** 2).sum(axis=1)
        num_peers = (labels == label).sum() - 1
        intra_dist = squared_dists[labels == label].sum() / max(num_peers, 1)
        inter_dist = min(
            squared_dists[labels == other].mean() for other in set(labels) - {label}
        )
        scores.append(
            (inter_dist - intra_dist) / max(inter_dist, intra_dist) if num_peers else 0
        )
    return np.mean(scores)


def run_lloyd_kmeans(points, centroids, iterations):
    for _ in range(iterations + 1):
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        labels = distances.round(12).argmin(axis=1)
        centroids = np.array(
            [
                points[labels == n].mean(axis=0) if n in labels else c
                for n, c in enumerate(centroids)
            ]
        )
    return labels, distances.min(axis=1)


def exact_pagerank(graph):
    index = {node: i for i, node in enumerate(graph)}
    transition = np.zeros((len(index), len(index)))
    for a, neighbors in graph.items():
        for b, weight in neighbors.items():
            transition[index[b], index[a]] = weight
    transition /= transition.sum(axis=0)
    teleport = np.full(len(index), 0.15 / len(index))
    return dict(
        zip(index, np.linalg.solve(np.eye(len(index)) - 0.85 * transition, teleport))
    )


def compute_hop_counts(source, graph, allowed=None):
    hops, queue = {source: 0}, [source]
    for node in queue:
        for neighbor in graph.get(node, ()):
            if neighbor not in hops and (allowed is None or neighbor in allowed):
                hops[neighbor] = hops[node] + 1
                queue.append(neighbor)
    return hops


def modularity(graph, labels):
    volumes = Counter()
    for node, neighbors in graph.items():
        volumes[labels[node]] += neighbors.total()
    internal_weight = sum(
        w for a in graph for b, w in graph[a].items() if labels[a] == labels[b]
    )
    return internal_weight / volumes.total() - sum(
        (v / volumes.total()) ** 2 for v in volumes.values()
    )


def louvain_modularity(graph):
    """Return the modularity achieved by the sequential Louvain method."""
    labels = {node: node for node in graph}
    volumes = Counter({node: graph[node].total() for node in graph})
    total_volume = volumes.total()
    order = random.Random(0).sample(sorted(graph), len(graph))
    moved = True
    while moved:
        moved = False
        for node in order:
            old_label, degree = labels[node], graph[node].total()
            volumes[old_label] -= degree
            label_weights = Counter({old_label: 1e-9})
            for neighbor, weight in graph[node].items():
                label_weights[labels[neighbor]] += weight * (neighbor != node)
            labels[node] = max(
                label_weights,
                key=lambda c: label_weights[c] - degree * volumes[c] / total_volume,
            )
            volumes[labels[node]] += degree
            moved |= labels[node] != old_label
    if len(set(labels.values())) == len(graph):
        return modularity(graph, labels)
    community_graph = defaultdict(Counter)
    for a, neighbors in graph.items():
        for b, weight in neighbors.items():
            community_graph[labels[a]][labels[b]] += weight
    return louvain_modularity(community_graph)
