"""Back-office batch jobs: pricing, promised delivery dates, regions and stock postings."""
