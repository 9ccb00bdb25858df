"""Spanish-language match reports: metric lines, Markdown and HTML rendering, and LLM commentary."""
