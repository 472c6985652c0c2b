"""Assign airports to existing clusters by nearest-neighbor voting.

``clusters`` reads and summarizes the clusters, ``tallies`` counts votes and ``voting`` handles classification
requests. ``checks`` runs the vote on existing cluster members, and ``propagation`` applies it iteratively.
"""
