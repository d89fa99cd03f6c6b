"""Jobs: golden loads from landed data, and the reports, work lists and audits built on them."""
