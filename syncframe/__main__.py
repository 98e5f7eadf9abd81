from syncframe.cli import main

main()
