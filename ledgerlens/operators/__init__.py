"""DataFrame operators: cleaning, features, segments, cohorts, analyses, reports, clustering, churn."""
