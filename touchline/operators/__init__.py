"""DataFrame-to-DataFrame operators: staging, statistics, marts, serving and checks."""
