"""Plans that compose operators into pipelines, and the jobs that write their results."""
