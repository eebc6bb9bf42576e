"""DataFrame operators: valid posts, features, learners, metrics and models."""
