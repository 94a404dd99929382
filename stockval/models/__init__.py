"""MLlib models for prices, stock on hand, miscounts and purchasing patterns."""
