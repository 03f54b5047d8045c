"""DataFrame-to-DataFrame operators: aggregates, filters, alerts, profiles,
validation, feed reports, score evaluation, features and models."""
