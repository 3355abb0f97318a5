"""Graph algorithms on the route network: reachability, connected components, PageRank and hub closure impact.

Each algorithm iterates joins and aggregations until convergence, with no limit on path length.
Its state is checkpointed to shared storage every few steps, and metrics are collected in the same pass.
"""
