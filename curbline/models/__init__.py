"""Models of tips, travel times and demand."""
