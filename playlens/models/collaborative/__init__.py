"""User-based collaborative filtering.

A *deviation* is a rating minus the user's mean rating. Given two users' deviations ``a`` and ``b`` on the games they
have in common, their similarity is ``(sum(a*b) + 1) / (sqrt(sum(a*a) * sum(b*b)) + 1)``. A user's predicted rating
for a game is their mean plus the similarity-weighted mean deviation of *all* the game's players.

Users with no games in common have similarity 1. Each prediction therefore starts from the game's unweighted totals and
is adjusted only for players who share a game with the user, so the full user-user matrix is never materialized.
"""
