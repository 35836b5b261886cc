"""Jobs on stored listing pages: extraction, snapshots, links and crawl audits."""
