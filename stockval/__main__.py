from stockval.cli import main

main()
