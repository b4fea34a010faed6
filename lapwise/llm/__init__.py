"""Text corpus preparation for language-model training: cleaning, scoring, mixing and encoding."""
