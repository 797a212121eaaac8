"""Train, score, evaluate and explain loan default models."""
