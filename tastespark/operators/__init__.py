"""DataFrame operators: ratings, similarity, LSH, prediction, profiles, evaluation."""
