from flowloom.cli import main

main()
