"""Reserve audits and reserve estimation for open claims."""
