"""DataFrame operators: text features, models, evaluation and reports."""
