"""Structured Streaming jobs: landed reports and CRM exports as file streams,
merged into the warehouse tables micro-batch by micro-batch."""
