"""Jobs: loads, load queues, write jobs, verification, dataset checks and reports."""
