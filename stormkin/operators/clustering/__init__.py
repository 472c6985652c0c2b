"""Cluster airports by their stored distances.

``kmedoids`` is the main algorithm and alternates ``assignment`` and ``election`` (the medoid update).
``starts``, ``swaps`` and ``samples`` improve the medoids or reduce the cost of finding them, ``monthly``
tracks clusters over time, and ``quality`` evaluates them. ``density`` and ``linkage`` do not use
medoids and build on ``graphs``.
"""
